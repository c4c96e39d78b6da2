"""Connected groups of a graph that is spread over the cluster, and the
exact comparison of large groups in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize

#: Links that one task joins into groups (some 50 MB).
TASK_LINKS = 1 << 20


def join_ends(to: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of nodes ``a`` and ``b``, pair by pair. ``to`` has the smallest node of each one's group."""
    while True:
        low, high = np.minimum(to[a], to[b]), np.maximum(to[a], to[b])
        open_ = low < high
        if not open_.any():
            return
        np.minimum.at(to, high[open_], low[open_])
        while (to != to[to]).any():
            to[:] = to[to]


def _join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest-numbered node that each node of a bounded number of links is connected to."""
    held = pa.Table.from_batches(list(batches))
    ends = pa.chunked_array([*held.column(0).chunks, *held.column(1).chunks]).combine_chunks().dictionary_encode()
    names, number = ends.dictionary, ends.indices.to_numpy()
    a, b = number[: held.num_rows], number[held.num_rows :]
    to = np.arange(len(names))
    join_ends(to, a, b)
    yield pa.RecordBatch.from_arrays([names, names.take(pa.array(to))], names=["node", "to"])


def connected_groups(links: DataFrame) -> DataFrame:
    """Each node of the undirected links ``a``-``b`` with its group, named by one of
    its nodes: columns ``node`` and ``group``.

    Every round each node joins its smallest neighbour, and the links are drawn
    anew between the joined nodes until few enough are left to finish in one
    task. Nodes should be hashes: in random order the links shrink by a constant factor a
    round. Only minima are gathered for a node, however many links it has, and each round is
    written to the shared folder, so nothing depends on earlier executors.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct())
    joined = None
    while left := links.count():
        if left <= TASK_LINKS:
            kind = links.schema["a"].dataType.simpleString()
            step = links.repartition(1).mapInArrow(_join_all, f"node {kind}, to {kind}")
        else:
            both = links.union(links.select("b", "a"))
            step = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("to")))
        if joined is None:
            joined = step.withColumnRenamed("to", "group")
        else:
            moved = step.withColumnRenamed("node", "group")
            joined = joined.join(moved, "group", "left").select("node", F.coalesce("to", "group").alias("group"))
        joined = materialize(joined)
        if left <= TASK_LINKS:
            break
        ends = links.join(step.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a").join(
            step.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b"
        )
        links = materialize(ends.select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a != b").distinct())
    if joined is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return joined


def compare_in_blocks(
    members: DataFrame, weight: str, limit: int, compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch], schema: str,
    compare_small: Callable[[pa.Table, np.ndarray], pa.RecordBatch] | None = None, small: int = 32,
) -> DataFrame:
    """Compare all members of each group with one another in tasks of bounded size.

    ``members`` has columns ``group`` and ``node``, a ``weight`` (how much of ``limit`` a member
    takes) and the data to compare. A group that weighs more than ``limit`` is
    dealt into blocks, and each pair of blocks is one unit of work.
    ``compare(rows, left, right)`` gets the unit's rows and the numbers of those
    to compare: all pairs of one block (``left`` and ``right`` are the same), or
    each of ``left`` with each of ``right``. ``compare_small(rows, starts)``, if given, gets many whole
    groups of at most ``small`` members at once, and where each one starts.
    """
    size = members.groupBy("group").agg(F.ceil(F.sum(weight) / limit).cast("int").alias("_blocks"))
    # fewer than one for each ``limit`` of weight, so they fit every worker and the members need not move to them
    large = materialize(size.where("_blocks > 1"))
    dealt = members.join(F.broadcast(large), "group", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = dealt.withColumn("_block", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    units = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda other: F.struct(F.least("_block", other).alias("low"), F.greatest("_block", other).alias("high")),
    )
    rows = dealt.withColumn("_unit", F.explode(units)).select("group", "_unit.low", "_unit.high", "_block", *[c for c in members.columns if c not in ("group", weight)])
    assert rows.columns[:4] == ["group", "low", "high", "_block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(unit: pa.Table) -> Iterator[pa.RecordBatch]:
            unit = unit.combine_chunks()
            block = unit.column("_block").to_numpy()
            left, right = [np.flatnonzero(block == unit.column(side)[0].as_py()) for side in ("low", "high")]
            if unit.num_rows > 1 and len(left) and len(right):
                yield compare(unit, left, right)

        def units(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
            """All units of a table."""
            sizes = np.diff(np.append(starts, table.num_rows))
            few = np.zeros(len(starts), bool)
            if compare_small is not None and len(starts):
                few = (sizes <= small) & (table.column("low").to_numpy() == table.column("high").to_numpy())[starts]
                some = np.flatnonzero(np.repeat(few & (sizes > 1), sizes))
                if len(some):
                    kept = sizes[few & (sizes > 1)]
                    yield compare_small(table.take(some).combine_chunks(), np.cumsum(kept) - kept)
            for i in np.flatnonzero(~few):
                yield from one(table.slice(starts[i], sizes[i]))

        held: list[pa.RecordBatch] = []  # the last unit, which may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            for side in ("group", "low", "high"):
                column = batch.column(side)
                new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
                new[0] |= bool(held) and held[-1].column(side)[-1] != column[0]
            starts = np.flatnonzero(new)
            if not len(starts):
                held.append(batch)
                continue
            before = sum(h.num_rows for h in held)
            whole = pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held = [batch.slice(starts[-1])]
            if whole.num_rows:
                yield from units(whole, np.unique([0, *(starts[:-1] + before)]))
        if held:
            yield from units(pa.Table.from_batches(held), np.zeros(1, np.int64))

    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "group", "low", "high").sortWithinPartitions("group", "low", "high").mapInArrow(run, schema)
