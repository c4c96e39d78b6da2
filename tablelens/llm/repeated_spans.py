"""Exact repeats of long byte strings across documents.

Every byte that lies in a string of 50 bytes which also starts in a document
with a smaller id is found, over the whole corpus, and can be cut out.

Passes over the texts do this without sorting the corpus or sending all strings:

1. Each 50-byte string is represented by the smallest hash of the 32-byte
   strings inside it, so equal strings have equal representatives. Neighbouring
   strings mostly share theirs and form a run. Representatives found in two
   documents or more are written to sorted hash arrays.
2. For those, the smallest document id is found, and whether all their runs
   have the same bytes. Inside long repeats they do, and the run is settled.
3. Only strings of the other runs are sent one by one, as hashes, and merged to
   the smallest document id of each.
4. Each text looks up its runs and strings and marks the bytes of those that an
   earlier document has.

Copies cost one entry for each task, so a group of copies of any size spreads.
A missing or shorter text has no repeats. Rows that share an id are one
document: neither removes the other. A row without an id comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.hash_arrays import HashArrays, by_shard, group_starts, numbers, shard_count, spread, write_shard
from tablelens.llm.textbytes import Texts, mix, slices, span_hash, with_text_columns
from tablelens.session import scratch_path
from tablelens.sources.tables import read_table

#: Bytes of a repeat.
SPAN_BYTES = 50
#: Bytes of the strings that represent it. More of them make more runs, fewer let more texts share one by chance.
_GRAM = 32
_LAST = np.iinfo(np.int64).max
#: The leading bits by which the first pass counts representatives. It only rules out those of
#: one document, so a few that share these bits by chance cost some work and change nothing.
_LEADING = np.uint64(2**64 - 2**24)


def _positions(texts: Texts, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All starts of spans, their document's place, their representatives, and the hash sums."""
    sums = texts.prefix_hash()
    count = np.maximum(0, np.diff(texts.offsets) - span + 1)
    n = len(texts.data)
    if not count.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), sums
    gram = min(_GRAM, span)
    least = span_hash(sums, np.arange(n - gram + 1), np.arange(gram, n + 1))
    width, done = span - gram + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    doc = np.repeat(np.arange(len(texts)), count)
    starts = np.arange(len(doc)) + np.repeat(texts.offsets[:-1] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    return starts, doc, least[starts], sums


def _merge(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """One entry for each key. ``doc`` becomes the smallest and sets ``many`` if
    there are others; ``text`` likewise sets ``varied``. Without ``doc``, entries
    of a key come from different documents."""
    order = np.argsort(arrays["key"])
    a = {c: x[order] for c, x in arrays.items()}
    starts = group_starts(a["key"])
    if not len(starts):
        return a
    out = {"key": a["key"][starts]}
    for name, flag in (("doc", "many"), ("text", "varied")):
        if name in a:
            out[name] = np.minimum.reduceat(a[name], starts)
            differ = out[name] != np.maximum.reduceat(a[name], starts)
        else:
            differ = np.diff(np.append(starts, len(order))) > 1
        if flag in a:
            out[flag] = np.logical_or.reduceat(a[flag], starts) | differ
    return {c: out[c] for c in arrays}


def _runs(representative: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last place of each run of spans with one representative, and its key."""
    if not len(doc):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(np.concatenate([[True], (representative[1:] != representative[:-1]) | (doc[1:] != doc[:-1])]))
    # the smallest of many hashes is a small number; as they are, most would lie in the first shards
    return first, np.append(first[1:], len(doc)) - 1, mix(representative[first])


def _lookup(table: HashArrays, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """``find`` for keys in any order."""
    known, back = np.unique(keys, return_inverse=True)
    there, values = table.find(known)
    return there[back], {c: v[back] for c, v in values.items()}


def _within(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All places of the given runs."""
    size = last - first + 1
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)


_KINDS = {"key": np.uint64, "doc": np.int64, "text": np.uint64, "many": np.bool_, "varied": np.bool_}
_RUNS = {"doc": np.int64, "varied": np.bool_}


def _write_repeated(docs: DataFrame, keys_of, columns: list[str], stored: list[str], folder: str, shards: int) -> None:
    """Gather ``columns`` for the keys of all texts and write what is ``stored`` for
    those that two documents or more have."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = keys_of()

        def parts():
            for batch in batches:
                ids = batch.column(0).fill_null(_LAST).to_numpy()
                for texts in slices(batch.column(1)):
                    found = each(texts)
                    found["doc"] = ids[texts.first + found["doc"]]
                    flags = {c: np.zeros(len(found["key"]), bool) for c in ("many", "varied") if c in columns}
                    merged = _merge(found | flags)
                    yield {c: merged[c] for c in columns}

        yield from spread(parts(), shards, _merge, planes=True)

    def write(shard: int, arrays: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        merged = _merge(arrays)
        write_shard(folder, shard, {c: merged[c][merged["many"]] for c in stored})
        yield numbers(keys=merged["many"].sum())

    rows = docs.mapInArrow(gather, ", ".join(["shard int", *[f"{c} binary" for c in columns]]))
    by_shard(rows, {c: _KINDS[c] for c in columns}, shards, write, "keys bigint", planes=True).agg(F.sum("keys")).collect()


def mark_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", span: int = SPAN_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes``, ``repeats`` (the removed runs as [first byte, end]) and
    ``kept`` (the other bytes, joined) to every document."""
    spark = docs.sparkSession
    shards = shard_count(docs, text)
    source = docs.select(F.col(key).cast("bigint"), F.col(text).cast("string"))
    seen, runs, strings = [scratch_path(spark, f"repeated-{x}") for x in ("grams", "runs", "strings")]

    def representatives():
        def each(texts: Texts) -> dict[str, np.ndarray]:
            _, doc, least, _ = _positions(texts, span)
            first, _, key = _runs(least, doc)
            return {"key": key & _LEADING, "doc": doc[first]}

        return each

    def whole_runs():
        table = HashArrays(seen, shards, {})

        def each(texts: Texts) -> dict[str, np.ndarray]:
            starts, doc, least, sums = _positions(texts, span)
            first, last, key = _runs(least, doc)
            there, _ = _lookup(table, key & _LEADING)
            first, last = first[there], last[there]
            return {"key": key[there], "doc": doc[first], "text": span_hash(sums, starts[first], starts[last] + span)}

        return each

    def single_strings():
        table = HashArrays(runs, shards, _RUNS)

        def each(texts: Texts) -> dict[str, np.ndarray]:
            starts, doc, least, sums = _positions(texts, span)
            first, last, key = _runs(least, doc)
            varied = _lookup(table, key)[1]["varied"]
            at = _within(first[varied], last[varied])
            return {"key": span_hash(sums, starts[at], starts[at] + span), "doc": doc[at]}

        return each

    _write_repeated(source, representatives, ["key", "many"], ["key"], seen, shards)
    _write_repeated(source, whole_runs, ["key", "doc", "text", "many", "varied"], ["key", "doc", "varied"], runs, shards)
    _write_repeated(source, single_strings, ["key", "doc", "many"], ["key", "doc"], strings, shards)

    def compute():
        run_table, string_table = HashArrays(runs, shards, _RUNS), HashArrays(strings, shards, {"doc": np.int64})

        def each(texts: Texts) -> list:
            own = texts.rows.column(texts.rows.num_columns - 1).fill_null(_LAST).to_numpy()
            starts, doc, least, sums = _positions(texts, span)
            first, last, key = _runs(least, doc)
            there, run = _lookup(run_table, key)
            whole = there & ~run["varied"] & (run["doc"] < own[doc[first]])
            at = _within(first[run["varied"]], last[run["varied"]])
            found, string = _lookup(string_table, span_hash(sums, starts[at], starts[at] + span))
            at = at[found & (string["doc"] < own[doc[at]])]
            hit = starts[np.concatenate([_within(first[whole], last[whole]), at])]
            depth = np.zeros(len(texts.data) + 1, np.int32)
            depth[hit] += 1
            depth[hit + span] -= 1
            removed = np.cumsum(depth[:-1]) > 0
            flags = np.zeros(256, bool)
            flags[1] = True
            begin, end, bounds = Texts(0, removed.view(np.uint8), texts.offsets).runs(flags)
            kept_at = np.concatenate([[0], np.cumsum(~removed)])[texts.offsets]
            low = texts.offsets[np.searchsorted(bounds, np.arange(len(begin)), "right") - 1] if len(begin) else begin
            pairs = pa.FixedSizeListArray.from_arrays(np.stack([begin - low, end - low], 1).ravel(), 2).cast(pa.list_(pa.int64()))
            kept = pa.Array.from_buffers(
                pa.binary(), len(texts), [None, pa.py_buffer(kept_at.astype(np.int32)), pa.py_buffer(texts.data[~removed])]
            )
            return [np.diff(texts.offsets), pa.ListArray.from_arrays(bounds.astype(np.int32), pairs), kept]

        return each

    carried = [c for c in (docs.columns if keep is None else keep) if c.lower() != "_own_id"]
    fields = [("n_bytes", "bigint"), ("repeats", "array<array<bigint>>"), ("kept", "binary")]
    carried = [c for c in carried if c.lower() not in {f for f, _ in fields}]
    marked = with_text_columns(docs.withColumn("_own_id", F.col(key).cast("bigint")), text, fields, compute, [*carried, "_own_id"])
    return marked.drop("_own_id")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its bytes, how many of them repeat an earlier
    document, in how many runs, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda n, r: n + r[1] - r[0])
    return mark_repeats(docs, keep=["doc_id"]).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
