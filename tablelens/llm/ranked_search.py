"""Ranked search over all documents with bit-sliced signatures.

The index holds documents in blocks. A block's signature is a Bloom filter for each
document, stored by slices: one bitmap over the documents for each filter position.
The bitmaps of a term's positions, combined, name every document that has the term and
a few that don't. Terms that occur 2, 4 or 8 times or more are entered again for each
of these steps, so the slices also bound how often a term occurs. The weighted slices
of a query's terms add up to an upper bound of each document's score. Documents
whose bound is below the best scores found so far are left out; all others are scored
exactly from the term counts that the block keeps beside the signature.

Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case.
A missing text has none, and a document without terms is never found. Repeated rows are
documents of their own. Among equal scores the smaller id comes first, a missing id last.
Repeated query rows count once; rows that share an id but not the text are ranked apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.textbytes import WORD_BYTES, mix, slices, span_hash, sum_by
from tablelens.session import materialize, scratch_path
from tablelens.sources.tables import read_table

RESULTS = 10
#: Filter positions of a term, and filter bits for each term of a document.
PROBES, BITS_PER_TERM = 3, 8
#: Steps of a term's count that are entered apart.
STEPS = (1, 2, 4, 8)
#: Documents in one block, and its entries at most (a larger document has its own block).
BLOCK_DOCS, BLOCK_ENTRIES = 2048, 1 << 19
#: Bytes of text tokenized at once, bytes of queries searched in one pass over the index,
#: and query terms whose slices are added up at once.
TEXT_BYTES, QUERY_BYTES, TERM_ROWS = 1 << 20, 1 << 18, 4096
_NO_ID = np.iinfo(np.int64).max

_PARTS = {
    "ids": np.int64, "lengths": np.int64, "most": np.int64, "signature": np.uint8, "terms": np.uint64, "found_in": np.int32,
    "bounds": np.int64, "codes": np.uint32, "times": np.uint32,
}
_INDEX = ", ".join(["documents bigint", "occurrences bigint", *[f"{p} binary" for p in _PARTS]])


def _positions(terms: np.ndarray, step: int, bits: int) -> np.ndarray:
    """The filter positions of each term that occurs ``step`` times or more."""
    return np.stack([mix(terms + np.uint64(step * 16 + p)) & np.uint64(bits - 1) for p in range(PROBES)]).astype(np.int64)


def _block(docs: list[tuple[int, int, np.ndarray, np.ndarray]], size: int) -> dict[str, np.ndarray]:
    """One block of documents (id, length, terms and their counts), none with more than ``size`` entries."""
    n = np.array([len(d[2]) for d in docs])
    term, times = np.concatenate([d[2] for d in docs]), np.concatenate([d[3] for d in docs])
    owner = np.repeat(np.arange(len(docs)), n)
    kinds, code, found_in = np.unique(term, return_inverse=True, return_counts=True)
    bits = BITS_PER_TERM * size
    flags = np.zeros(bits * len(docs), bool)
    for step in STEPS:
        some = times >= step
        flags[_positions(term[some], step, bits) * len(docs) + owner[some]] = True
    bounds = np.concatenate([[0], np.cumsum(n)])
    return {
        "ids": np.array([d[0] for d in docs]), "lengths": np.array([d[1] for d in docs]), "most": np.maximum.reduceat(times, bounds[:-1]),
        "signature": np.packbits(flags.reshape(bits, len(docs)), axis=1), "terms": kinds, "found_in": found_in, "bounds": bounds, "codes": code, "times": times,
    }


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The index: a row for each block of documents of like size. Write it as Parquet
    to search it more than once."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def finish(size: int) -> pa.RecordBatch:
            block = _block(held.pop(size), size)
            columns = [pa.array([len(block["ids"])]), pa.array([int(block["lengths"].sum())])]
            columns += [pa.array([np.ascontiguousarray(block[p], kind).tobytes()], pa.binary()) for p, kind in _PARTS.items()]
            return pa.RecordBatch.from_arrays(columns, names=["documents", "occurrences", *_PARTS])

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in slices(batch.column(1), TEXT_BYTES):
                low = texts.lower()
                starts, ends, bounds = low.runs(WORD_BYTES)
                kinds, code = np.unique(span_hash(low.prefix_hash(), starts, ends), return_inverse=True)
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                entry, times = np.unique(owner * max(1, len(kinds)) + code, return_counts=True)
                parts = np.searchsorted(entry, np.arange(len(texts) + 1) * max(1, len(kinds)))
                term = kinds[entry % max(1, len(kinds))]
                for i in np.flatnonzero(np.diff(parts)):
                    a, b = parts[i], parts[i + 1]
                    entries = b - a + sum(int((times[a:b] >= s).sum()) for s in STEPS[1:])
                    size = 1 << max(5, int(entries - 1).bit_length())
                    held.setdefault(size, []).append((ids[texts.first + i], bounds[i + 1] - bounds[i], term[a:b], times[a:b]))
                    if len(held[size]) >= min(BLOCK_DOCS, max(1, BLOCK_ENTRIES // size)):
                        yield finish(size)
        for size in sorted(held):
            yield finish(size)

    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_ID)).alias("id"), F.col(text).cast("string"))
    return rows.mapInArrow(work, _INDEX)


def _arrays(batch: pa.RecordBatch, row: int, parts: tuple[str, ...] | dict) -> dict[str, np.ndarray]:
    return {p: np.frombuffer(batch.column(p)[row].as_buffer(), _PARTS[p]) for p in parts}


def _document_counts(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """In how many documents each of the terms occurs; those that occur in none are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                block = _arrays(batch, row, ("terms", "found_in"))
                _, here, there = np.intersect1d(terms, block["terms"], assume_unique=True, return_indices=True)
                total[here] += block["found_in"][there]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    found = index.select("terms", "found_in").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in found.collect()}  # no more than the query has terms


def _gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term that occurs so many times adds to a score, for a weight of 1."""
    return (1000000000 * times) // (1000 * times + 8 * damping)


class _Search:
    """The best documents for a set of queries, block after block."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], documents: int, occurrences: int, results: int):
        #: All query terms with their weights; for each query, its terms' numbers and how often it has each.
        self.terms, self.weights, self.queries = terms, weights, queries
        self.documents, self.occurrences, self.results = documents, occurrences, results
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        self.scored = 0

    def bounds(self, block: dict[str, np.ndarray], damping: np.ndarray) -> np.ndarray:
        """No document's score for a query is above its bound."""
        n = len(block["ids"])
        signature = block["signature"].reshape(-1, -(-n // 8))
        # a count of 2 or 3 is taken as 3, and so on; the last step as the document's greatest count
        steps = [np.zeros(n), *[_gain(np.minimum(block["most"], s), damping) for s in (*[2 * s - 1 for s in STEPS[:-1]], _NO_ID >> 32)]]
        steps = np.stack(steps).astype(np.float32)
        out = np.zeros((len(self.queries), n), np.float32)
        for first in range(0, len(self.terms), TERM_ROWS):
            terms = self.terms[first : first + TERM_ROWS]
            level, has = np.zeros((len(terms), n), np.uint8), None
            for step in STEPS:
                rows = np.bitwise_and.reduce(signature[_positions(terms, step, len(signature))], axis=0)
                has = rows if has is None else has & rows
                level += np.unpackbits(has, axis=1, count=n)
            gain = steps[level, np.arange(n)]
            weight = np.zeros((len(self.queries), len(terms)), np.float32)
            for q, (number, times) in enumerate(self.queries):
                own = slice(*np.searchsorted(number, [first, first + len(terms)]))
                weight[q, number[own] - first] = times[own] * self.weights[number[own]]
            out += weight @ gain
        return out * np.float32(1.0001)  # more than rounding can take away

    def scores(self, block: dict[str, np.ndarray], damping: np.ndarray, query: int, docs: np.ndarray) -> np.ndarray:
        """The exact scores of some documents of a block."""
        number, times = self.queries[query]
        at = np.minimum(np.searchsorted(block["terms"], self.terms[number]), len(block["terms"]) - 1)
        here = block["terms"][at] == self.terms[number]
        weight = np.zeros(len(block["terms"]), np.int64)
        weight[at[here]] = (times * self.weights[number])[here]
        n = block["bounds"][docs + 1] - block["bounds"][docs]
        parts = np.concatenate([[0], np.cumsum(n)])
        entry = np.arange(parts[-1]) + np.repeat(block["bounds"][docs] - parts[:-1], n)
        own = weight[block["codes"][entry]]
        return sum_by(own * _gain(block["times"][entry].astype(np.int64), np.repeat(damping[docs], n)), parts)

    def add(self, block: dict[str, np.ndarray]) -> None:
        damping = 25 + 75 * block["lengths"] * self.documents // self.occurrences
        bounds = self.bounds(block, damping)
        for q, bound in enumerate(bounds):
            open_ = np.flatnonzero(bound > 0)
            # the most promising ones first: their scores rule out most others
            first = open_ if len(open_) <= self.results else open_[np.argpartition(-bound[open_], self.results - 1)[: self.results]]
            for part in (first, np.setdiff1d(open_, first, assume_unique=True)):
                score, ids = self.best[q]
                if len(score) == self.results:
                    part = part[bound[part] >= score[-1]]
                if len(part):
                    self.scored += len(part)
                    score = np.concatenate([score, self.scores(block, damping, q, part)])
                    ids = np.concatenate([ids, block["ids"][part]])
                    order = np.lexsort((ids, -score))
                    order = order[score[order] > 0][: self.results]
                    self.best[q] = score[order], ids[order]


def search(index: DataFrame, queries: DataFrame, text: str = "text", key: str = "item_id", results: int = RESULTS) -> DataFrame:
    """The best documents of each query: the query's id, ``rank`` from 1, ``doc_id`` and ``score``."""
    spark = index.sparkSession
    size = index.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"), F.coalesce(F.sum("occurrences"), F.lit(0)).alias("all")).first()
    queries = queries.select(F.col(key).alias("_item"), F.col(text).cast("string").alias("_text")).distinct()
    amount = queries.agg(F.coalesce(F.sum(F.octet_length("_text") + 64), F.lit(0))).first()[0]
    passes = max(1, -(-amount // QUERY_BYTES))
    found = None
    for k in range(passes):
        # the sum above and an even spread of hashes bound each pass
        rows = queries.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(passes)) == k).collect()
        asked = []
        for texts in slices(pa.array([r["_text"] for r in rows], pa.string())):
            low = texts.lower()
            starts, ends, bounds = low.runs(WORD_BYTES)
            hashes = span_hash(low.prefix_hash(), starts, ends)
            asked += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *[a[0] for a in asked]]))
        counts = _document_counts(index, terms)
        # terms of no document can't add to a score
        weights = np.array([math.floor(1000 * math.log((2 * size["n"] + 2) / (2 * counts[i] + 1))) if i in counts else 0 for i in range(len(terms))], np.int64)
        numbered = [(np.searchsorted(terms, a), times) for a, times in asked]
        shared = spark.sparkContext.broadcast((terms, weights, numbered))
        best = index.drop("documents", "occurrences").mapInArrow(_best_of_part(shared, size["n"], size["all"], results), "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
        names = spark.createDataFrame([(i, r["_item"]) for i, r in enumerate(rows)], f"query bigint, item {queries.schema['_item'].dataType.simpleString()}")
        best = best.join(F.broadcast(names), "query").select(F.col("item").alias(key), "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
        best = best if passes == 1 else materialize(best)
        found = best if found is None else found.union(best)
    return found


def _best_of_part(shared, documents: int, occurrences: int, results: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Search(*shared.value, documents, occurrences, results)
        for batch in batches:
            for row in range(batch.num_rows):
                state.add(_arrays(batch, row, _PARTS))
        query = np.repeat(np.arange(len(state.best)), [len(s) for s, _ in state.best])
        score, ids = [np.concatenate([np.zeros(0, np.int64), *[b[i] for b in state.best]]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(score)], names=["query", "doc_id", "score"])

    return work


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item, to see what a corpus holds on it."""
    path = scratch_path(spark, "search-index")
    build_index(read_table(spark, folder, "documents")).write.parquet(path)
    return search(spark.read.parquet(path), read_table(spark, folder, "benchmark"))
