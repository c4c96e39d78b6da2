"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Pairs of neighbouring tokens are counted over the whole training corpus in
Spark. The counts of all pairs, and one entry for each word, are stored as sorted
hash arrays that scoring workers map into memory. Pairs seen once, most of all,
are stored apart as keys without a count.

Tokens are the text's runs of anything but white space, A-Z in lower case, and
one end token. A missing text counts as empty and has only the end token.
Repeated rows count each time. Words are told apart by 48 bits of hash. A model
of no texts gives every token probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.hash_arrays import HashArrays, by_shard, group_starts, numbers, shard_count, spread, write_shard
from tablelens.llm.textbytes import SOLID_BYTES, Texts, mix, slices, span_hash, sum_by, with_text_columns
from tablelens.llm.training import fold
from tablelens.session import scratch_path
from tablelens.sources.tables import read_table

#: Bytes of text whose tokens are looked up together.
LOOKUP_BYTES = 1 << 20

_KEPT_BITS = np.uint64(0xFFFFFFFFFFFF0000)
_START, _END = np.uint64(0x5354415254000000), np.uint64(0x454E440000000000)
#: No word's key; under it the numbers of pairs seen 1, 2, 3 and 4 times travel with the words.
_TOTALS = np.uint64(1)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by the end token; the token before
    each (or the start mark); and the bounds of each text's part."""
    low = texts.lower()
    starts, ends, bounds = low.runs(SOLID_BYTES)
    bounds = bounds + np.arange(len(bounds))
    token = np.full(bounds[-1], _END, np.uint64)
    word = np.ones(len(token), bool)
    word[bounds[1:] - 1] = False
    token[word] = span_hash(low.prefix_hash(), starts, ends) & _KEPT_BITS
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[bounds[:-1]] = _START
    return token, before, bounds


def pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9FB21C651E98DF25) ^ token)


def _add_up(arrays: dict[str, np.ndarray], sums: tuple[str, ...], order: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """One entry for each key: the named arrays summed, the others as they are."""
    order = np.argsort(arrays["key"]) if order is None else order
    key = arrays["key"][order]
    starts = group_starts(key)
    out = {"key": key[starts]}
    for c, a in arrays.items():
        if c != "key":
            a = a[order]
            out[c] = (np.add.reduceat(a, starts, dtype=a.dtype) if len(starts) else a) if c in sums else a[starts]
    return out


#: A pair travels as the high halves of its words' hashes and their joint rest: 12 bytes.
_PAIR = {"before": np.uint32, "token": np.uint32, "rest": np.uint32, "count": np.uint32}
_WORD = {"key": np.uint64, "total": np.int64, "once": np.int64, "twice": np.int64, "more": np.int64, "kinds": np.int64}
_STORED = {c: np.int64 for c in _WORD if c != "key"}


def _count_pairs(docs: DataFrame, text: str, shards: int) -> DataFrame:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half, low = np.uint64(32), np.uint64(16)

        def parts():
            for batch in batches:
                for texts in slices(batch.column(0)):
                    token, before, _ = tokens(texts)
                    rest = ((before >> low) & np.uint64(0xFFFF)) << low | (token >> low) & np.uint64(0xFFFF)
                    yield {
                        "key": pair_key(before, token), "before": (before >> half).astype(np.uint32),
                        "token": (token >> half).astype(np.uint32), "rest": rest.astype(np.uint32),
                        "count": np.ones(len(token), np.uint32),
                    }

        for batch in spread(parts(), shards, lambda a: _add_up(a, ("count",))):
            yield batch.remove_column(1)

    return docs.select(text).mapInArrow(gather, "shard int, before binary, token binary, rest binary, count binary")


@dataclass
class PairModel:
    pairs: str
    #: Pairs seen once.
    rare: str
    words: str
    shards: int
    #: Tokens seen in training, distinct ones, and texts.
    tokens: int
    vocabulary: int
    texts: int
    #: Distinct pairs.
    kinds: int
    pair_discounts: tuple[float, float, float]
    kind_discounts: tuple[float, float, float]
    #: Share of the word distribution that goes to all words alike.
    uniform: float

    def log_probabilities(self, token: np.ndarray, before: np.ndarray, words: HashArrays, pairs: HashArrays, rare: HashArrays) -> tuple[np.ndarray, np.ndarray]:
        """Log10 of each token's probability after the one before, and its count in training."""
        known, back = np.unique(np.concatenate([token, before]), return_inverse=True)
        _, word = words.find(known)
        here, context = back[: len(token)], back[len(token) :]
        count = np.where(token == _END, self.texts, word["total"][here])
        if not self.tokens:
            return np.zeros(len(token)), count
        kinds = word["kinds"]
        d = np.array([0.0, *self.kind_discounts])
        single = (kinds - d[np.minimum(kinds, 3)]) / self.kinds + self.uniform / (self.vocabulary + 1)
        d1, d2, d3 = self.pair_discounts
        total = np.maximum(1, word["total"])
        # a context without training has all its mass left
        left = np.where(word["total"] > 0, (d1 * word["once"] + d2 * word["twice"] + d3 * word["more"]) / total, 1)
        p = left[context] * single[here]
        keys, back = np.unique(pair_key(before, token), return_inverse=True)
        seen = pairs.find(keys)[1]["count"].astype(np.float64)
        open_ = np.flatnonzero(seen == 0)
        seen[open_] = rare.find(keys[open_])[0]
        p += (seen - np.array([0, d1, d2, d3])[np.minimum(seen, 3).astype(np.int64)])[back] / total[context]
        return np.log10(p), count


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """The modified Kneser-Ney discounts for counts of 1, 2 and more."""
    if not n1 or not n2:
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5)
    return tuple(min(max(d, 0.05), k - 0.05) for d, k in zip(raw, (1, 2, 3)))


def fit(docs: DataFrame, text: str = "text") -> PairModel:
    """Count the pairs of all texts and write the model's arrays."""
    spark = docs.sparkSession
    shards = shard_count(docs, text)
    pairs, rare, words = [scratch_path(spark, f"model-{name}") for name in ("pairs", "rare-pairs", "words")]

    def count_shard(shard: int, a: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        half, low, rest = np.uint64(32), np.uint64(16), a["rest"].astype(np.uint64)
        before = a["before"].astype(np.uint64) << half | (rest >> low) << low
        token = a["token"].astype(np.uint64) << half | (rest & np.uint64(0xFFFF)) << low
        found = _add_up({"key": pair_key(before, token), "before": before, "token": token, "count": a["count"].astype(np.int64)}, ("count",))
        count = found["count"]
        write_shard(pairs, shard, {"key": found["key"][count > 1], "count": np.minimum(count[count > 1], 2**32 - 1).astype(np.uint32)})
        write_shard(rare, shard, {"key": found["key"][count == 1]})
        ones, zeros = np.ones(len(count), np.int64), np.zeros(len(count), np.int64)
        contexts = {"key": found["before"], "total": count, "once": ones * (count == 1), "twice": ones * (count == 2), "more": ones * (count > 2), "kinds": zeros}
        followers = {"key": found["token"], "total": zeros, "once": zeros, "twice": zeros, "more": zeros, "kinds": ones}
        totals = {"key": np.array([_TOTALS])} | {c: np.array([(count == k).sum()]) for k, c in enumerate(_STORED, 1)}
        yield from spread(iter([contexts, followers, totals]), shards, lambda x: _add_up(x, tuple(_STORED)))

    def word_shard(shard: int, a: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        a = _add_up(a, tuple(_STORED))
        of_pairs = a["key"] == _TOTALS
        pair_totals = {f"pairs{k}": a[c][of_pairs].sum() for k, c in enumerate(_STORED, 1)}
        a = {c: v[~of_pairs] for c, v in a.items()}
        write_shard(words, shard, a)
        marks = (a["key"] == _START) | (a["key"] == _END)
        yield numbers(
            tokens=a["total"].sum(), vocabulary=((a["total"] > 0) & ~marks).sum(), texts=a["total"][a["key"] == _START].sum(),
            kinds=a["kinds"].sum(), **{f"n{k}": (a["kinds"] == k).sum() for k in (1, 2, 3, 4)}, **pair_totals,
        )

    stored = ", ".join(f"{c} binary" for c in _WORD)
    counted = by_shard(_count_pairs(docs, text, shards), _PAIR, shards, count_shard, f"shard int, {stored}")
    totals = ("tokens", "vocabulary", "texts", "kinds", *[f"n{k}" for k in (1, 2, 3, 4)], *[f"pairs{k}" for k in range(1, 6)])
    of_words = (
        by_shard(counted, _WORD, shards, word_shard, ", ".join(f"{c} bigint" for c in totals)).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals]).first()
    )
    d = _discounts(*[of_words[f"n{k}"] for k in (1, 2, 3, 4)])
    more = of_words["kinds"] and (of_words["vocabulary"] + 1 - of_words["n1"] - of_words["n2"])
    uniform = (d[0] * of_words["n1"] + d[1] * of_words["n2"] + d[2] * more) / max(1, of_words["kinds"])
    return PairModel(
        pairs, rare, words, shards, of_words["tokens"], of_words["vocabulary"] + (of_words["texts"] > 0), of_words["texts"],
        of_words["kinds"], _discounts(*[of_words[f"pairs{k}"] for k in (1, 2, 3, 4)]), d, uniform,
    )


def score(docs: DataFrame, model: PairModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``log10_p`` (of
    the whole text), ``perplexity`` and ``unigram_log10_p`` (by counts plus one)."""

    def compute():
        words = HashArrays(model.words, model.shards, _STORED)
        pairs = HashArrays(model.pairs, model.shards, {"count": np.uint32})
        rare = HashArrays(model.rare, model.shards, {})

        def each(texts: Texts) -> list:
            token, before, bounds = tokens(texts)
            p, count = model.log_probabilities(token, before, words, pairs, rare)
            plain = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))
            n = np.diff(bounds)
            total = np.add.reduceat(p, bounds[:-1])
            return [n, sum_by(count > 0, bounds), total, 10 ** np.minimum(-total / n, 300), np.add.reduceat(plain, bounds[:-1])]

        return each

    fields = [("n_tokens", "bigint"), ("n_known", "bigint"), ("log10_p", "double"), ("perplexity", "double"), ("unigram_log10_p", "double")]
    return with_text_columns(docs, text, fields, compute, keep, LOOKUP_BYTES)


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document. A seventh of the documents is
    held out of training, to compare the model with plain word counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs.where(fold("doc_id", 7) != 2))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_log10_p").alias("base_score"), F.col("log10_p").alias("score"), "perplexity",
    )
