"""Words, lines and rolling hashes of many texts at once, on their UTF-8 bytes.

An Arrow batch of strings is one byte buffer with offsets. The functions here
work on that buffer with NumPy: no Python loop runs over words or characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes worked on at once, few enough for a processor's cache; a longer text
#: is taken alone, whole.
SLICE_BYTES = 1 << 17

_U = np.uint64
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)
_STEP = int(0x9E3779B97F4A7C15)
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_WORD_STEP = 0xD6E8FEB86659FD93

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Lower-case ASCII letters, digits and every byte of a non-ASCII character.
WORD_BYTES = byte_class((48, 57), (97, 122), (128, 255))
#: Everything but the space and the control characters from tab to carriage return.
SOLID_BYTES = ~byte_class((32, 32), (9, 13))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> _U(30))
    h *= _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


_POWERS: dict[int, np.ndarray] = {}


def _powers(step: int, n: int) -> np.ndarray:
    held = _POWERS.get(step)
    if held is None or len(held) < n:
        base = np.full(max(n, SLICE_BYTES + 1), step & (2**64 - 1), dtype=np.uint64)
        base[0] = 1
        held = _POWERS[step] = np.cumprod(base, dtype=np.uint64)
        if n > 1 << 24:
            _POWERS.pop(step)
    return held[:n]


@dataclass
class Texts:
    """Some whole texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    #: The carried columns of the same rows, where there are any.
    rows: pa.RecordBatch | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """The texts with A-Z in lower case."""
        return Texts(self.first, LOWER[self.data], self.offsets, self.rows)

    def strings(self) -> pa.StringArray:
        """The texts as an Arrow column over the same bytes."""
        return pa.StringArray.from_buffers(len(self), pa.py_buffer(self.offsets.astype(np.int32)), pa.py_buffer(self.data))

    def prefix_hash(self) -> np.ndarray:
        """Running sums from which ``span_hash`` reads any span's hash."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * _powers(_STEP, len(self.data)), out=out[1:])
        return out

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes of a class, never across texts: their starts,
        their ends, and for each text the number of its first run (plus the total)."""
        inside = member[self.data]
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        low, high = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        start[low], end[high] = inside[low], inside[high]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _powers(_STEP_BACK, len(sums))[starts])


def window_hash(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes (the caller drops
    windows that cross texts); empty if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out = out * _U(_WORD_STEP) + words[i : i + n]
    return mix(out + _U(size))


def sum_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups; group i is ``values[bounds[i]:bounds[i + 1]]``."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``size`` bytes.
    A missing text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def set_aside(df: DataFrame, names: set[str]) -> tuple[DataFrame, list]:
    """The table with its own columns of the given names renamed, so that a step can add such
    columns for itself; and the columns to select afterwards to have the table's own again."""
    own = {c: f"_own_{i}" for i, c in enumerate(df.columns) if c.lower() in names}
    return df.withColumnsRenamed(own), [F.col(f"`{own.get(c, c)}`").alias(c) for c in df.columns]


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: list[tuple[str, str]],
    compute: Callable[[], Callable[[Texts], list]],
    keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns that are computed from whole texts, row by row.

    ``compute()`` runs once in each task and returns a function from a
    ``Texts`` to one array for each field, of the field's own type. ``keep`` names the columns to carry
    (all by default). An input column with the name of an added one gives way
    to it.
    """
    names = {name.lower() for name, _ in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    # by position: the text may also be among the kept columns
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_text_to_read"))
    schema = T.StructType(
        [rows.schema[i] for i in range(len(kept))]
        + [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields]
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = compute()
        for batch in batches:
            for texts in slices(batch.column(len(kept)), slice_bytes):
                part = batch.slice(texts.first, len(texts)).remove_column(len(kept))
                texts.rows = part
                made = [a if isinstance(a, pa.Array) else pa.array(a) for a in each(texts)]
                columns = part.columns
                yield pa.RecordBatch.from_arrays(columns + made, names=schema.names)

    return rows.mapInArrow(work, schema)
