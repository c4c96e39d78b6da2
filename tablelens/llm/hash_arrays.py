"""Sorted hash arrays: large key-value tables that workers map into memory.

Spark spreads the keys over shards by their leading bits; each shard is sorted
and written once, as raw arrays, to the session's shared folder. A worker maps
the files it needs, so it holds no more than the pages that it touches, and
looks up sorted keys in order. The files outlive the executors that wrote them.

The shared folder is reached through ``pyarrow.fs``. Files of a mounted folder
are mapped in place; those of a remote store are first copied to an unnamed
temporary file of the worker, which ends with it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a task gathers before it passes them on.
BUFFER_KEYS = 1 << 21
#: Text whose keys lie in one shard.
SHARD_BYTES = 1 << 26


def shard_count(docs: DataFrame, text: str = "text") -> int:
    """Shards for what is gathered from all texts: as many as the session has shuffle
    partitions, and more if one would stand for over ``SHARD_BYTES`` of text."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col(text).cast("string"))), F.lit(0))).first()[0]
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards in the order of the keys, so that sorted keys have sorted shards."""
    return (((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))


def to_planes(name: str, array: np.ndarray) -> bytes:
    """An array with the first bytes of all its entries together, then the second ones, and so on, so that
    the zeros of small numbers compress well on their way. Of a ``key``, differences are kept."""
    if name == "key":
        array = np.diff(array, prepend=array.dtype.type(0))
    return np.ascontiguousarray(array).view(np.uint8).reshape(len(array), array.itemsize).T.tobytes()


def from_planes(name: str, planes: pa.Buffer, kind: type) -> np.ndarray:
    """The array that ``to_planes`` got."""
    size = np.dtype(kind).itemsize
    array = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)
    return np.cumsum(array, dtype=kind) if name == "key" else array


def spread(
    parts: Iterator[dict[str, np.ndarray]], shards: int, merge: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], planes: bool = False
) -> Iterator[pa.RecordBatch]:
    """Gather arrays (``key`` and others of its length), merge what has equal
    keys, and pass them on as one binary row for each shard. ``merge`` gets the
    arrays unsorted and returns them sorted by key. With ``planes`` they are sent as such."""
    write = to_planes if planes else lambda _, array: array.tobytes()
    held: list[dict[str, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        if not held:
            return
        all_ = merge({c: np.concatenate([h[c] for h in held]) for c in held[0]})
        held.clear()
        bounds = np.searchsorted(shard_of(all_["key"], shards), np.arange(shards + 1))
        full = np.flatnonzero(np.diff(bounds))
        columns = [pa.array(full, pa.int32())]
        columns += [pa.array([write(c, a[bounds[i] : bounds[i + 1]]) for i in full], pa.binary()) for c, a in all_.items()]
        yield pa.RecordBatch.from_arrays(columns, names=["shard", *all_])

    for part in parts:
        held.append(part)
        if sum(len(h["key"]) for h in held) >= BUFFER_KEYS:
            yield from flush()
    yield from flush()


def by_shard(
    rows: DataFrame, types: dict[str, type], shards: int, work: Callable[[int, dict[str, np.ndarray]], Iterator[pa.RecordBatch]], schema: str, planes: bool = False
) -> DataFrame:
    """Bring each shard's arrays together and run ``work(shard, arrays)`` on
    them; it yields the result's rows. ``planes`` says that they were sent as such."""
    read = from_planes if planes else lambda _, buffer, kind: np.frombuffer(buffer, kind).copy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, {c: [] for c in types}

        def finish() -> Iterator[pa.RecordBatch]:
            arrays = {c: np.concatenate(held[c]) for c in types}
            for c in types:
                held[c].clear()
            yield from work(current, arrays)

        for batch in batches:
            for i, shard in enumerate(batch.column(0).to_pylist()):
                if shard != current and current is not None:
                    yield from finish()
                current = shard
                for k, (c, kind) in enumerate(types.items()):
                    held[c].append(read(c, batch.column(k + 1)[i].as_buffer(), kind))
        if current is not None:
            yield from finish()

    return rows.select("shard", *types).repartitionById(shards, "shard").sortWithinPartitions("shard").mapInArrow(run, schema)


def numbers(**values: int) -> pa.RecordBatch:
    """One row of whole numbers."""
    return pa.RecordBatch.from_pydict({k: pa.array([int(v)], pa.int64()) for k, v in values.items()})


def write_shard(folder: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    """Write a shard's arrays. A repeated task writes the same files again."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    for name, array in arrays.items():
        target = f"{path}/{shard:06d}.{name}"
        part = f"{target}.{np.random.default_rng().integers(1 << 62):x}"
        with store.open_output_stream(part) as out:
            out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
        store.move(part, target)


class HashArrays:
    """Reads a folder of shards. ``types`` names the arrays besides ``key``."""

    def __init__(self, folder: str, shards: int, types: dict[str, type]):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.shards, self.types, self.open = shards, types, {}

    def _array(self, shard: int, name: str, kind: type) -> np.ndarray:
        at = (shard, name)
        if at not in self.open:
            path = f"{self.path}/{shard:06d}.{name}"
            info = self.store.get_file_info(path)
            if info.type == fs.FileType.NotFound or not info.size:
                self.open[at] = np.zeros(0, kind)
            elif isinstance(self.store, fs.LocalFileSystem):
                self.open[at] = np.memmap(path, kind, "r").view(np.ndarray)  # plain arrays are cut faster
            else:
                copy = tempfile.TemporaryFile()
                with self.store.open_input_stream(path) as source:
                    while piece := source.read(1 << 24):
                        copy.write(piece)
                copy.flush()
                self.open[at] = np.memmap(copy, kind, "r").view(np.ndarray)
        return self.open[at]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """For sorted keys: which are there, and their values (0 where not)."""
        found = np.zeros(len(keys), bool)
        values = {c: np.zeros(len(keys), kind) for c, kind in self.types.items()}
        shard = shard_of(keys, self.shards)
        starts = group_starts(shard)
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            own = self._array(int(shard[a]), "key", np.uint64)
            if not len(own):
                continue
            at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
            hit = own[at] == keys[a:b]
            if not hit.any():
                continue
            found[a:b] = hit
            for c, kind in self.types.items():
                values[c][a:b][hit] = self._array(int(shard[a]), c, kind)[at[hit]]
        return found, values


def write_table(rows: DataFrame, folder: str, shards: int) -> None:
    """Write a table of whole numbers as hash arrays: its first column is the
    key (unique), the others are values of type int64."""
    names = ["key", *rows.columns[1:]]
    types = {n: np.uint64 if n == "key" else np.int64 for n in names}

    def ordered(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        order = np.argsort(arrays["key"])
        return {n: arrays[n][order] for n in names}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from spread(({n: b.column(i).to_numpy().view(types[n]) for i, n in enumerate(names)} for b in batches), shards, ordered, planes=True)

    def write(shard: int, arrays: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        write_shard(folder, shard, ordered(arrays))
        yield numbers(keys=len(arrays["key"]))

    packed = rows.toDF(*names).mapInArrow(gather, ", ".join(["shard int", *[f"{n} binary" for n in names]]))
    by_shard(packed, types, shards, write, "keys bigint", planes=True).agg({"keys": "sum"}).collect()
