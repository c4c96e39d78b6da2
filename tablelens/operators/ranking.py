"""Ranking rows within a key by an ordering, at any size.

A key with at most ``WINDOW_LIMIT`` rows is ranked by a window over the key
(one task per key). A larger key is ranked in a distributed way: its rows are
range-partitioned on the ordering and sorted within each partition; each row's
position in its partition plus the sizes of all earlier partitions (a table of
one row per partition) gives its rank. No task holds more than a partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import materialize

WINDOW_LIMIT = 1_000_000
ROWS_PER_RANGE = 500_000
_INDEX_BITS = 33  # monotonically_increasing_id: partition id above bit 33


def ranked(df: DataFrame, key: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (1-based, INT) by ``order`` within each value of ``key``.

    ``order`` must not tie within a key (add a unique tie-break). The input is
    persisted, since it is read once to size the keys and again to rank; it is
    usually an aggregate, much smaller than the table it came from.
    """
    df = df.persist()
    sizes = {r[0]: int(r[1]) for r in df.groupBy(key).count().collect()}
    small = [k for k, n in sizes.items() if n <= WINDOW_LIMIT]
    large = [k for k, n in sizes.items() if n > WINDOW_LIMIT]
    parts = []
    if small or not large:
        w = Window.partitionBy(key).orderBy(*order)
        parts.append(df.where(F.col(key).isin(small)).withColumn(rank_col, F.row_number().over(w).cast("int")))
    for k in large:
        parts.append(_ranked_by_ranges(df.where(F.col(key) == k), order, rank_col, sizes[k]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ranked_by_ranges(part: DataFrame, order: list[Column], rank_col: str, rows: int) -> DataFrame:
    n_ranges = max(2, math.ceil(rows / ROWS_PER_RANGE))
    placed = (
        part.repartitionByRange(n_ranges, *order).sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_id", _INDEX_BITS))
        .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    )
    # The placement is materialised once so that sizes and positions agree.
    placed = materialize(placed)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
        .drop("_id", "_range", "_pos", "_offset")
    )
