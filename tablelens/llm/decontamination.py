"""Benchmark decontamination by a broadcast set of hashed test n-grams.

Benchmark items are cut into windows of ten words (a shorter item is one
window). The windows' hashes are broadcast in blocks of bounded size; every
training text is scanned whole, each hit is checked against the item's words,
and the words inside hit windows can be cut out or their documents dropped.

A missing or empty text has no words and no hits; an item without words has no
window. Repeated rows are scanned each for itself. Items that repeat an id
count once for a document, and an item without an id is named by the empty
string. Input columns named like an added one are replaced.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.textbytes import WORD_BYTES, Texts, set_aside, slices, span_hash, window_hash, with_text_columns
from tablelens.session import materialize
from tablelens.sources.tables import read_table

#: Words in a window.
WINDOW_WORDS = 10
#: Most windows broadcast at once (a few hundred bytes each); more take further passes.
BLOCK_WINDOWS = 200_000
#: Bits of the table that rules out most windows of a text at once.
_FILTER_BITS = 22

_HITS = "array<struct<start:bigint,end:bigint,first_byte:bigint,last_byte:bigint>>"


def _words(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    low = texts.lower()
    starts, ends, bounds = low.runs(WORD_BYTES)
    return low, starts, ends, bounds, span_hash(low.prefix_hash(), starts, ends)


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """One row for each window of an item: its hash, its length and its words."""
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).cast("string").alias("text"))

    def cut(batches):
        for batch in batches:
            found: dict[str, list] = {"item": [], "hash": [], "size": [], "words": []}
            for texts in slices(batch.column(1)):
                low, starts, ends, bounds, hashes = _words(texts)
                for i in range(len(texts)):
                    a, b = int(bounds[i]), int(bounds[i + 1])
                    n = min(size, b - a)
                    for k, h in enumerate(window_hash(hashes[a:b], n) if n else ()):
                        w = [low.data[starts[j] : ends[j]].tobytes() for j in range(a + k, a + k + n)]
                        found["item"].append(batch.column(0)[texts.first + i].as_py())
                        found["hash"].append(int(h.astype(np.int64)))
                        found["size"].append(n)
                        found["words"].append(b" ".join(w))
            yield pa.RecordBatch.from_pydict(
                found, pa.schema([("item", pa.string()), ("hash", pa.int64()), ("size", pa.int32()), ("words", pa.binary())])
            )

    return rows.mapInArrow(cut, "item string, hash bigint, size int, words binary")


def _scan(docs: DataFrame, text: str, windows: list, first: bool) -> DataFrame:
    """Add the hits of one block of windows to ``_hits`` and ``_items``."""
    wanted: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item, h, n, words in windows:
        wanted[n][h & (2**64 - 1)][bytes(words)].add(item)
    block = docs.sparkSession.sparkContext.broadcast({n: {h: dict(w) for h, w in hs.items()} for n, hs in wanted.items()})

    def compute():
        shift = np.uint64(64 - _FILTER_BITS)
        filters = {}
        for n, hashes in block.value.items():
            flags = np.zeros(1 << _FILTER_BITS, bool)
            keys = np.sort(np.fromiter(hashes, np.uint64, len(hashes)))
            flags[(keys >> shift).astype(np.int64)] = True
            filters[n] = flags, keys

        def each(texts: Texts) -> list:
            low, starts, ends, bounds, hashes = _words(texts)
            hits: list[list] = [[] for _ in range(len(texts))]
            items: list[set] = [set() for _ in range(len(texts))]
            for n, (flags, keys) in filters.items():
                made = window_hash(hashes, n)
                near = np.flatnonzero(flags[(made >> shift).astype(np.int64)])
                near = near[np.isin(made[near], keys)]
                owner = np.searchsorted(bounds, near, "right") - 1
                for at, doc in zip(near[near + n <= bounds[owner + 1]].tolist(), owner[near + n <= bounds[owner + 1]].tolist()):
                    spelled = b" ".join(low.data[starts[j] : ends[j]].tobytes() for j in range(at, at + n))
                    if found := block.value[n][int(made[at])].get(spelled):
                        items[doc] |= found
                        hits[doc].append((at - int(bounds[doc]), at + n - int(bounds[doc]), int(starts[at] - texts.offsets[doc]), int(ends[at + n - 1] - texts.offsets[doc])))
            spans = [[dict(zip(("start", "end", "first_byte", "last_byte"), h)) for h in x] for x in hits]
            kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "end", "first_byte", "last_byte")]))
            return [np.diff(bounds), pa.array(spans, kind), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

        return each

    new = with_text_columns(docs, text, [("n_words", "bigint"), ("_new_hits", _HITS), ("_new_items", "array<string>")], compute)
    if first:
        return new.withColumnsRenamed({"_new_hits": "_hits", "_new_items": "_items"})
    return new.withColumns(
        {"_hits": F.concat("_hits", "_new_hits"), "_items": F.array_union("_items", "_new_items")}
    ).drop("_new_hits", "_new_items")


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    size: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Add ``n_words``, ``_hits`` (the hit windows, in words and bytes) and
    ``_items`` (ids of the items found) to every document."""
    windows = item_windows(items, item_id, item_text, size)
    count = windows.count()
    blocks = max(1, -(-2 * count // block_windows)) if count > block_windows else 1
    found = docs.drop("_hits", "_items")
    for k in range(blocks):
        # the count above, and an even spread of hashes, bound each block
        rows = windows.where(F.pmod("hash", F.lit(blocks)) == k).distinct().collect() if count else []
        found = _scan(found, text, rows, first=k == 0)
        if k + 1 < blocks:
            found = materialize(found)
    return found


def _cut_spans(docs: DataFrame, text: str) -> DataFrame:
    """The documents with the bytes of all hit windows taken out of the text."""

    def cut(batches):
        for batch in batches:
            texts, hits = batch.column(text).to_pylist(), batch.column("_hits").to_pylist()
            for i, spans in enumerate(hits):
                if spans:
                    raw, out, at = texts[i].encode(), [], 0
                    for s in sorted(spans, key=lambda s: s["first_byte"]):
                        out.append(raw[at : max(at, s["first_byte"])])
                        at = max(at, s["last_byte"])
                    texts[i] = b"".join([*out, raw[at:]]).decode()
            columns = [pa.array(texts, batch.schema.field(text).type) if c == text else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(cut, docs.schema)


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", whole_documents: bool = True, **options) -> DataFrame:
    """The documents without benchmark text, with their own columns: documents
    that hold a window are dropped, or only its words if ``whole_documents``
    is false."""
    docs, own = set_aside(docs, {"n_words", "_hits", "_items"})
    found = find_passages(docs, items, text, **options)
    clean = found.where(F.size("_items") == 0) if whole_documents else _cut_spans(found, text)
    return clean.select(*own)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those inside windows of benchmark items,
    the number of items found, and a digest of their ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    # windows in order: each adds the words that no earlier one covered
    hits = F.array_sort("_hits")
    covered = F.aggregate(
        hits,
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("to")),
        lambda acc, h: F.struct(
            (acc["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(acc["to"], h["start"]))).alias("n"),
            F.greatest(acc["to"], h["end"]).alias("to"),
        ),
    )["n"]
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("_items"), ","), 256).alias("items_sha256"), (F.size("_items") > 0).alias("contaminated"),
    )
