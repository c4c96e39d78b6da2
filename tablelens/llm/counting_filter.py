"""Counting quotient filters: exact counts of whole numbers in little space.

The numbers of a filter have a fixed number of bits. An invertible permutation
spreads them evenly; the leading bits of the result (the quotient) say where an entry
lies and only the rest (the remainder) is stored with it. Nothing is lost: quotient,
remainder and the inverse permutation give the number back.

A filter is one run of bytes: the quotients as a bitmap with a one for each entry and
a zero after each quotient's last one, then the remainders in whole bytes, then the counts
in a byte each, those of 255 or more in full at the end. Its entries are sorted, so filters
are merged like sorted lists.

``count_numbers`` counts over a cluster: every task packs its numbers into a filter for
each shard, and each shard merges what arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelens.llm.hash_arrays import group_starts

#: Numbers that a task gathers before it packs them.
BUFFER_NUMBERS = 1 << 20
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def permute(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Spread whole numbers of ``bits`` bits evenly over their range (a bijection)."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    for factor in _FACTORS:
        numbers = numbers * np.uint64(factor) & mask
        numbers = numbers ^ (numbers >> half)
    return numbers


def restore(permuted: np.ndarray, bits: int) -> np.ndarray:
    """The numbers that ``permute`` had."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    for factor in reversed(_FACTORS):
        permuted = permuted ^ (permuted >> half)
        permuted = permuted * np.uint64(pow(factor, -1, 1 << 64)) & mask
    return permuted


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of sorted, distinct keys of ``bits`` bits."""
    quotient_bits = min(bits, max(1, len(keys)).bit_length())
    rest = bits - quotient_bits
    quotient = (keys >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(keys), np.int64)
    ones = np.zeros(len(keys) + (1 << quotient_bits), bool)
    ones[quotient + np.arange(len(keys))] = True
    remainder = np.ascontiguousarray(keys & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
    large = counts >= 255
    parts = [np.array([len(keys)], "<i8"), np.packbits(ones), np.ascontiguousarray(remainder), np.minimum(counts, 255).astype(np.uint8), counts[large].astype("<i8")]
    return b"".join(p.tobytes() for p in parts)


def unpack(filter_: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a filter and their counts."""
    n = int(np.frombuffer(filter_, "<i8", 1)[0])
    quotient_bits = min(bits, max(1, n).bit_length())
    rest = bits - quotient_bits
    at, size = 8, -(-(n + (1 << quotient_bits)) // 8)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(filter_, np.uint8, size, at)))
    at, width = at + size, -(-rest // 8)
    remainder = np.zeros((n, 8), np.uint8)
    remainder[:, :width] = np.frombuffer(filter_, np.uint8, n * width, at).reshape(n, width)
    at += n * width
    counts = np.frombuffer(filter_, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(filter_, "<i8", -1, at + n)
    quotient = (ones - np.arange(n)).astype(np.uint64)
    return (quotient << np.uint64(rest)) | remainder.view("<u8").ravel().astype(np.uint64), counts


def merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of distinct keys from several, their counts added up."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")  # finds the sorted runs and merges them
    key = key[order]
    starts = group_starts(key)
    return key[starts], np.add.reduceat(count[order], starts) if len(starts) else count


def count_numbers(
    rows: DataFrame, find: Callable[[], Callable[[pa.RecordBatch], Iterator[np.ndarray]]], bits: int, shard_bits: int, least: int = 1
) -> DataFrame:
    """Count whole numbers of ``bits`` bits over all rows: columns ``number`` and ``n``, for
    those that occur ``least`` times or more. ``find()`` runs once in each task and
    returns a function from a batch of rows to arrays of numbers."""
    shard_bits = min(shard_bits, bits - 1)
    rest = bits - shard_bits

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers_of, held = find(), []

        def flush() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(permute(np.concatenate(held), bits), return_counts=True)
            held.clear()
            bounds = np.searchsorted(keys >> np.uint64(rest), np.arange((1 << shard_bits) + 1).astype(np.uint64))
            full = np.flatnonzero(np.diff(bounds))
            own = keys & np.uint64((1 << rest) - 1)
            filters = [pack(own[bounds[i] : bounds[i + 1]], counts[bounds[i] : bounds[i + 1]], rest) for i in full]
            yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(filters, pa.binary())], names=["shard", "filter"])

        for batch in batches:
            for found in numbers_of(batch):
                held.append(found)
                if sum(map(len, held)) >= BUFFER_NUMBERS:
                    yield from flush()
        if held:
            yield from flush()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, counts, waiting = None, [], [], 0

        def finish() -> pa.RecordBatch:
            key, count = merge(keys, counts)
            some = count >= least
            numbers = restore(key[some] | np.uint64(shard << rest), bits)
            return pa.RecordBatch.from_arrays([pa.array(numbers.view(np.int64)), pa.array(count[some])], names=["number", "n"])

        for batch in batches:
            for own, filter_ in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != shard:
                    if keys:
                        yield finish()
                    shard, keys, counts, waiting = own, [], [], 0
                key, count = unpack(filter_.as_buffer(), rest)
                keys.append(key)
                counts.append(count)
                waiting += len(key)
                if waiting > max(BUFFER_NUMBERS, len(keys[0])):
                    merged = merge(keys, counts)
                    keys, counts, waiting = [merged[0]], [merged[1]], 0
        if keys:
            yield finish()

    packed = rows.mapInArrow(gather, "shard bigint, filter binary")
    return packed.repartition(1 << shard_bits, "shard").sortWithinPartitions("shard").mapInArrow(combine, "number bigint, n bigint")
