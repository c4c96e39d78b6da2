"""Collocations: the phrases of two and three words that each language uses far more
often than its words' frequencies suggest.

Texts are split at ``. , ; : ! ?`` and line breaks into pieces, and those at spaces and
tabs into words, A-Z in lower case. All words and phrases are counted exactly. A
phrase can't be more frequent than its parts, so only frequent words get a number, and
only pairs and triples whose parts are frequent are counted: as whole numbers, a pair from the
numbers of its words, a triple from those of its first pair and its last word, in
counting quotient filters.

A phrase scores ``floor(1000000 * a * a / (l * r))``: ``a`` its own count, ``l`` and ``r``
those of the parts it is cut into, at the cut with the lowest score. A pair goes if a triple
around it has at least half of its count. A missing language counts as ``und``; a missing
text has no words. Repeated rows count each time. Words are told apart by 64 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.counting_filter import count_numbers
from tablelens.llm.hash_arrays import HashArrays, shard_count, write_table
from tablelens.llm.textbytes import Texts, byte_class, mix, slices, span_hash
from tablelens.session import materialize, scratch_path
from tablelens.sources.tables import read_table

#: Least count of a phrase, and how many phrases each language gets.
MIN_COUNT, PHRASES = 10, 2000
#: Share of a pair's count, in percent, at which a triple around it takes its place.
COVERED_PERCENT = 50
#: Bytes of text whose words are looked up together.
SLICE_BYTES = 1 << 19

_BREAK = byte_class((10, 13), (33, 33), (44, 44), (46, 46), (58, 59), (63, 63))
_WORD = ~(_BREAK | byte_class((9, 9), (32, 32)))


def _words(texts: Texts, language: np.ndarray) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased texts; the words' starts, ends and keys (of word and language); and whether
    each word follows the one before in its piece."""
    low = texts.lower()
    starts, ends, bounds = low.runs(_WORD)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    key = mix(span_hash(low.prefix_hash(), starts, ends) + language[texts.first :][owner])
    breaks = np.cumsum(_BREAK[low.data])[starts] if len(starts) else starts
    follows = np.zeros(len(starts), bool)
    follows[1:] = (breaks[1:] == breaks[:-1]) & (owner[1:] == owner[:-1])
    return low, starts, ends, key, follows


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy().view(np.uint64)


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows, written once, with consecutive numbers from 0 in ``id``; and how many they are."""
    rows = materialize(rows)
    sizes = {r["part"]: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    before, offsets = 0, []
    for part in sorted(sizes):
        offsets.append((part, before))
        before += sizes[part]
    offsets = rows.sparkSession.createDataFrame(offsets, "part int, before bigint")
    # the built-in number counts from 0 in each partition, beside the partition's own
    placed = rows.withColumn("_at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("_at", 33).cast("int"))
    own = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), "part").withColumn("id", own + F.col("before")).drop("part", "_at", "before"), before


def _score(a: str, left: str, right: str) -> Column:
    """In decimals of 38 digits: the products may pass 64 bits."""
    a, left, right = [f"cast({c} as decimal(18, 0))" for c in (a, left, right)]
    return F.expr(f"({a} * {a} * 1000000) div ({left} * {right})")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, phrases: int = PHRASES, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The first ``phrases`` phrases of each language, best first: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``."""
    spark = docs.sparkSession
    language = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    docs = docs.select(language.alias("lang"), F.xxhash64(language).alias("key"), F.col(text).cast("string").alias("text"))
    texts = docs.select("key", "text")
    shards = shard_count(texts)
    shard_bits = shards.bit_length()

    def find_words():
        return lambda batch: (_words(t, _languages(batch))[3] for t in slices(batch.column(1), SLICE_BYTES))

    words, n_words = _numbered(count_numbers(texts, find_words, 64, shard_bits, min_count))
    word_bits = max(1, n_words.bit_length())
    word_folder, pair_folder = scratch_path(spark, "word-numbers"), scratch_path(spark, "pair-numbers")
    write_table(words.select("number", "id"), word_folder, shards)

    def tell_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The language of each frequent word, once in a task; and how many words each language has."""
        table, told = HashArrays(word_folder, shards, {"id": np.int64}), np.zeros(n_words, bool)
        for batch in batches:
            language = _languages(batch)
            for texts in slices(batch.column(1), SLICE_BYTES):
                _, starts, _, key, _ = _words(texts, language)
                key, first = np.unique(key, return_index=True)
                known, found = table.find(key)
                new = np.flatnonzero(known)
                new = new[~told[found["id"][new]]]
                told[found["id"][new]] = True
                own = language[texts.first + np.searchsorted(texts.offsets, starts[first[new]], "right") - 1]
                n = np.diff(np.searchsorted(starts, texts.offsets))
                of_texts = language[texts.first : texts.first + len(n)]
                yield pa.RecordBatch.from_arrays([pa.array(found["id"][new]), pa.array(own.view(np.int64)), pa.nulls(len(new), pa.int64())], names=["id", "key", "n"])
                yield pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.int64()), pa.array(of_texts.view(np.int64)), pa.array(n)], names=["id", "key", "n"])

    told = texts.mapInArrow(tell_languages, "id bigint, key bigint, n bigint")
    told = materialize(told.groupBy("id", F.when(F.col("id").isNull(), F.col("key")).alias("_key")).agg(F.min("key").alias("key"), F.sum("n").alias("n")))
    totals = told.where("id is null").select("key", "n").join(docs.select("key", "lang").distinct(), "key")
    words = materialize(words.join(told.where("id is not null").select("id", "key"), "id"))

    def numbered_words():
        """For a batch: each word's number, whether it has one, and whether it follows the one before."""
        table = HashArrays(word_folder, shards, {"id": np.int64})

        def each(batch: pa.RecordBatch):
            for texts in slices(batch.column(1), SLICE_BYTES):
                *_, key, follows = _words(texts, _languages(batch))
                key, back = np.unique(key, return_inverse=True)
                known, found = table.find(key)
                yield found["id"].view(np.uint64)[back], known[back], follows

        return each

    def pairs_of(number: np.ndarray, known: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each pair, and where its first word is."""
        at = np.flatnonzero(known[:-1] & known[1:] & follows[1:])
        return number[at] << np.uint64(word_bits) | number[at + 1], at

    def find_pairs():
        each = numbered_words()
        return lambda batch: (pairs_of(*found)[0] for found in each(batch))

    if 2 * word_bits > 64:
        raise ValueError("more than 2**32 frequent words")
    pairs, n_pairs = _numbered(count_numbers(texts, find_pairs, 2 * word_bits, shard_bits, min_count))
    pair_bits = max(1, n_pairs.bit_length())
    if pair_bits + word_bits > 64:
        raise ValueError("the numbers of a pair and a word take more than 64 bits")
    hashed = pairs.select("number", "id").mapInArrow(_mixed, "key bigint, id bigint")
    write_table(hashed, pair_folder, shards)

    def find_triples():
        each, table = numbered_words(), HashArrays(pair_folder, shards, {"id": np.int64})

        def triples(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for number, known, follows in each(batch):
                pair, at = pairs_of(number, known, follows)
                keys, back = np.unique(mix(pair), return_inverse=True)
                there, found = table.find(keys)
                frequent = there[back]
                first = np.flatnonzero(frequent[:-1] & frequent[1:] & (at[1:] == at[:-1] + 1))
                yield found["id"].view(np.uint64)[back[first]] << np.uint64(word_bits) | number[at[first] + 2]

        return triples

    triples = count_numbers(texts, find_triples, pair_bits + word_bits, shard_bits, min_count)

    mask = F.lit((1 << word_bits) - 1)
    first = words.select(F.col("id").alias("w1"), F.col("n").alias("n1"), "key")
    second = words.select(F.col("id").alias("w2"), F.col("n").alias("n2"))
    pairs = pairs.select("id", F.col("n").alias("a"), F.shiftrightunsigned("number", word_bits).alias("w1"), F.col("number").bitwiseAND(mask).alias("w2"))
    pairs = materialize(pairs.join(first, "w1").join(second, "w2"))
    last = pairs.select(F.col("id").alias("last"), F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("a_last"), F.col("n2").alias("n3"))
    triples = triples.select(F.shiftrightunsigned("number", word_bits).alias("id"), F.col("number").bitwiseAND(mask).alias("w3"), F.col("n").alias("a3"))
    triples = materialize(triples.join(pairs, "id").join(last, ["w2", "w3"]))

    around = triples.select("id", "a3").union(triples.select("last", "a3")).groupBy("id").agg(F.max("a3").alias("longer"))
    kept = pairs.join(around, "id", "left").where(f"longer is null or 100 * longer < {covered_percent} * a")
    of_two = kept.select("key", "w1", "w2", F.lit(None).cast("bigint").alias("w3"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), _score("a", "n1", "n2").alias("score"))
    cuts = triples.withColumns({"s1": _score("a3", "n1", "a_last"), "s2": _score("a3", "a", "n3")})
    early = F.col("s1") <= F.col("s2")
    of_three = cuts.select(
        "key", "w1", "w2", "w3", F.col("a3").alias("a"),
        F.when(early, F.col("n1")).otherwise(F.col("a")).alias("l"), F.when(early, F.col("a_last")).otherwise(F.col("n3")).alias("r"), F.least("s1", "s2").alias("score"),
    )
    # all phrases that may be among the first, ties included; only their words are spelled
    order = Window.partitionBy("key").orderBy(F.desc("score"), F.desc("a"))
    best = materialize(of_two.union(of_three).withColumn("rank", F.rank().over(order)).where(F.col("rank") <= phrases).drop("rank"))
    needed = best.select(F.explode(F.array("w1", "w2", "w3")).alias("id")).distinct()
    spelled = materialize(_spell(texts, words.join(needed, "id", "left_semi"), shards))
    for w in ("w1", "w2", "w3"):
        best = best.join(spelled.select(F.col("id").alias(w), F.col("word").alias(f"{w}_word")), w, "left")
    named = best.withColumn("phrase", F.concat_ws(" ", "w1_word", "w2_word", "w3_word"))
    order = Window.partitionBy("key").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= phrases)
    return ranked.join(totals, "key").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _spell(texts: DataFrame, words: DataFrame, shards: int) -> DataFrame:
    """The given words (``number`` and ``id``) as text."""
    folder = scratch_path(texts.sparkSession, "words-to-spell")
    write_table(words.select("number", "id"), folder, shards)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, told = HashArrays(folder, shards, {"id": np.int64}), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                low, starts, ends, key, _ = _words(part, _languages(batch))
                key, first = np.unique(key, return_index=True)
                known, found = table.find(key)
                new = np.flatnonzero(known)
                new = new[~np.isin(found["id"][new], told)]
                told = np.concatenate([told, found["id"][new]])
                first = first[new]
                spelled = [low.data[a:b].tobytes().decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found["id"][new]), pa.array(spelled, pa.string())], names=["id", "word"])

    return texts.mapInArrow(find, "id bigint, word string").dropDuplicates(["id"])


def _mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spreads the first column's numbers evenly, as sorted hash arrays need them."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(mix(batch.column(0).to_numpy().view(np.uint64)).view(np.int64)), batch.column(1)], names=["key", "id"])


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
