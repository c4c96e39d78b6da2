"""Near-duplicate documents: a similarity join on word n-grams.

Documents are alike if the Jaccard similarity of their sets of five-word
shingles reaches the threshold. Candidates come from bands of MinHash values: two
documents meet if all hashes of some band agree. All bands have one length, the
longest with which a pair at the threshold still meets in some band with the
target recall. Candidates are then compared exactly.

Equal texts are one node of the graph, whatever their number. A text of fewer
than five words is one shingle; a missing text or one without words is like no
other. Rows that repeat an id keep a row each. Input columns named like an added
one are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.groups import compare_in_blocks, connected_groups
from tablelens.llm.textbytes import WORD_BYTES, Texts, set_aside, span_hash, window_hash, with_text_columns
from tablelens.session import materialize
from tablelens.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 20
#: Hashes in a tree's full prefix.
TREE_DEPTH = 10
#: Chance that a pair at the threshold becomes a candidate.
TARGET_RECALL = 0.999
#: Shingles compared in one unit of work.
BLOCK_SHINGLES = 1 << 17


def prefix_length(threshold: float, trees: int = TREES, depth: int = TREE_DEPTH, recall: float = TARGET_RECALL) -> int:
    """The longest prefix with which a pair at the threshold still meets in some tree."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and the bounds of each text's part."""
    low = texts.lower()
    starts, ends, bounds = low.runs(WORD_BYTES)
    words = span_hash(low.prefix_hash(), starts, ends)
    n = np.diff(bounds)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.zeros(count.sum(), np.uint64)
    parts = np.concatenate([[0], np.cumsum(count)])
    long = np.repeat(n >= size, count)
    at = np.arange(len(out)) + np.repeat(bounds[:-1] - parts[:-1], count)
    if long.any():
        out[long] = window_hash(words, size)[at[long]]
    for i in np.flatnonzero((n > 0) & (n < size)):
        out[parts[i]] = window_hash(words[bounds[i] : bounds[i + 1]], int(n[i]))[0]
    return out, parts


def _prefixes(texts: Texts, size: int, trees: int, length: int) -> list[np.ndarray | None]:
    """For each text, the hash of its prefix in each tree."""
    found, parts = shingles(texts, size)
    filled = np.diff(parts) > 0
    starts = parts[:-1][filled]
    seeds = np.random.default_rng(1).integers(1, 1 << 32, (trees, length), dtype=np.uint64)
    keys = np.zeros((filled.sum(), trees), np.uint64)
    low, high = found.astype(np.uint32), (found >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    for t in range(trees if len(starts) else 0):
        signature = [np.minimum.reduceat((low ^ np.uint32(seed)) * high, starts).astype(np.uint64) for seed in seeds[t]]
        joined = np.full(len(starts), t + 1, np.uint64)
        for s in signature:
            joined = (joined ^ s) * np.uint64(0x9FB21C651E98DF25)
            joined ^= joined >> np.uint64(29)
        keys[:, t] = joined
    rows: list[np.ndarray | None] = [None] * len(texts)
    for i, k in zip(np.flatnonzero(filled), keys.view(np.int64)):
        rows[i] = k
    return rows


def _compare(threshold: float, size: int):
    """Counts each member's links in a unit of work, and names its neighbourhood."""

    def compare(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        from tablelens.llm.textbytes import slices

        sets = []
        for texts in slices(rows.column("text")):
            found, parts = shingles(texts, size)
            sets += [np.unique(found[a:b]) for a, b in zip(parts[:-1], parts[1:])]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        value, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(left), len(right)), np.float32)
        width = max(1, (1 << 24) // len(sets))
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            part = slice(*np.searchsorted(column, [a, a + width]))
            has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - a)), np.float32)
            has[owner[part], column[part] - a] = 1
            common += has[left] @ has[right].T
        union = sizes[left][:, None] + sizes[right][None, :] - common
        linked = common >= threshold * union - 1e-6
        if np.array_equal(left, right):
            np.fill_diagonal(linked, False)
        copies = rows.column("copies").to_numpy()
        links = np.zeros(len(sets), np.int64)
        links[left] += linked @ copies[right]
        if not np.array_equal(left, right):
            links[right] += linked.T @ copies[left]
        near = np.arange(len(sets))
        while True:  # the smallest member that a chain of links leads to
            l = np.minimum(near[left], np.where(linked, near[right][None, :], len(sets)).min(1))
            after = near.copy()
            after[left] = l
            after[right] = np.minimum(after[right], np.where(linked, after[left][:, None], len(sets)).min(0))
            if (after == near).all():
                break
            near = after
        some = np.flatnonzero(links)
        node = rows.column("node")
        return pa.RecordBatch.from_arrays(
            [node.take(some).combine_chunks(), node.take(near[some]).combine_chunks(), pa.array(links[some])], names=["a", "b", "links"]
        )

    return compare


def _classed(docs: DataFrame, text: str, key: str, threshold: float, size: int, trees: int, recall: float) -> tuple[DataFrame, DataFrame]:
    """The documents with ``class_id``, ``n_links``, ``_class`` (one value for each class, none for a
    text without words) and ``_again`` (whether several rows of the class have its id); and the texts for which that is so."""
    length = prefix_length(threshold, trees, recall=recall)
    body = F.col(text).cast("string")
    has_word = body.rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    # equal texts are one node; its id and number of copies are all that is gathered for it
    noded = docs.withColumn("_node", F.when(has_word, F.unhex(F.md5(body.cast("binary")))))
    # a missing id comes after all others
    place = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("id"))
    nodes = materialize(
        noded.where("_node is not null").groupBy(F.col("_node").alias("node"), place.alias("first")).agg(F.count("*").alias("rows"))
        .groupBy("node").agg(F.min("first").alias("first"), F.min_by("rows", "first").alias("same"), F.sum("rows").alias("copies"))
    )

    def compute():
        return lambda texts: [pa.array(_prefixes(texts, size, trees, length), pa.list_(pa.int64()))]

    prefixes = with_text_columns(noded.where("_node is not null"), text, [("prefix", "array<bigint>")], compute, keep=["_node"])
    placed = prefixes.select(F.col("_node").alias("node"), F.explode("prefix").alias("prefix"))
    meeting = materialize(
        placed.groupBy("prefix").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("prefix", "low")
    )
    candidates = connected_groups(placed.join(meeting, "prefix").select(F.col("node").alias("a"), F.col("low").alias("b")))

    chosen = materialize(candidates.join(nodes, "node").select("node", "group", "copies", F.col("first.id").alias("first")))
    wanted = docs.select(F.col(key).alias("id"), body.alias("text")).withColumn("node", F.unhex(F.md5(F.col("text").cast("binary"))))
    members = wanted.join(chosen.withColumnRenamed("node", "_node"), F.col("id").eqNullSafe(F.col("first")) & (F.col("node") == F.col("_node")))
    members = members.dropDuplicates(["node"]).withColumn("weight", F.length("text") / 6 + 1)
    members = materialize(members.select("group", "weight", "node", "copies", "text"))
    links = materialize(compare_in_blocks(members, "weight", BLOCK_SHINGLES, _compare(threshold, size), "a binary, b binary, links bigint"))
    classes = connected_groups(links)
    named = nodes.join(classes, "node").groupBy("group", "first").agg(F.sum("same").alias("same"))
    named = materialize(named.groupBy("group").agg(F.min("first").alias("class_first"), F.min_by("same", "first").alias("class_same")))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = materialize(
        nodes.join(classes.join(named, "group"), "node", "left").join(counted, "node", "left")
        .where("copies > 1 or links > 0")
        .select(
            F.col("node").alias("_node"), F.coalesce("class_first", "first")["id"].alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("group", "node").alias("_class"), (F.coalesce("class_same", "same") > 1).alias("_again"),
        )
    )
    out = noded.join(known, "_node", "left")
    classed = out.select(
        *[F.col(f"`{c}`") for c in docs.columns], F.when(F.col("_class").isNull(), F.col(key)).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("_class", "_node").alias("_class"), F.coalesce("_again", F.lit(False)).alias("_again"),
    )
    return classed, known.where("_again")


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD, size: int = SHINGLE_WORDS,
    trees: int = TREES, recall: float = TARGET_RECALL,
) -> DataFrame:
    """Add ``class_id`` (the smallest id of all documents that a chain of links leads
    to, its own if there is none) and ``n_links`` (how many other documents are
    alike, copies included) to every document."""
    docs = docs.drop("class_id", "n_links", "_node", "_class", "_again")
    return _classed(docs, text, key, threshold, size, trees, recall)[0].drop("_class", "_again")


def one_of_each(
    docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD, size: int = SHINGLE_WORDS, trees: int = TREES, recall: float = TARGET_RECALL
) -> DataFrame:
    """The documents, with their own columns, with one left of each class: the row with the
    class's own id, and any one of them if several rows have it."""
    docs, own = set_aside(docs, {"class_id", "n_links", "_node", "_class", "_again"})
    classed, repeated = _classed(docs, text, key, threshold, size, trees, recall)
    kept = classed.where(F.col(key).eqNullSafe(F.col("class_id")))
    if repeated.isEmpty():
        return kept.select(*own)
    return kept.where("not _again").union(kept.where("_again").dropDuplicates(["_class"])).select(*own)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id", "n_links")
