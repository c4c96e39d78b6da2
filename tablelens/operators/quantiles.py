"""Quantiles: exact order statistics at scale, interpolated quantiles and sketches.

Exact quantiles never gather the values of a column in one task. Values are
first reduced to a histogram of distinct values (partial aggregation before the
shuffle, so a value held by a third of the rows costs one row), then running
counts over the sorted distinct values are computed in range buckets: bucket
totals are tiny and summed in one place, and each bucket is ordered in its own
task. Only the few selected values come back to the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col_of

# Above this many distinct values per column, running counts are computed in
# range buckets instead of one ordered partition per column.
SINGLE_PARTITION_DISTINCT_LIMIT = 1_000_000
# Target distinct values per bucket on the bucketed path.
DISTINCT_PER_BUCKET = 250_000
MAX_BUCKETS = 20_000
# A value histogram with at most this many rows (over all columns) is brought
# back whole and ranked in one place: at most a few MB, proven by fetching one
# row more than the limit.
SMALL_HISTOGRAM_ROWS = 100_000


def value_histogram(df: DataFrame, cols: list[str], *, drop_nan: bool = True) -> DataFrame:
    """Long-form histogram (column_name, value, n) of the non-NULL values of ``cols``.

    Values are cast to DOUBLE. NaN is dropped unless ``drop_nan`` is False, in
    which case it sorts above every number, as Spark orders it.
    """
    items = F.array(
        *[F.struct(F.lit(c).alias("column_name"), col_of(c).cast("double").alias("value")) for c in cols]
    )
    long = df.select(F.inline(items))
    keep = F.col("value").isNotNull()
    if drop_nan:
        keep = keep & ~F.isnan("value")
    return long.where(keep).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def running_totals(
    hist: DataFrame,
    key: str,
    order: str,
    weights: list[str],
    distinct_per_key: dict[str, int],
) -> DataFrame:
    """Add inclusive running sums ``cum_<w>`` of ``weights`` over ``order`` within ``key``.

    ``hist`` holds one row per (key, order) value. ``distinct_per_key`` is its row
    count per key, used to choose between one ordered partition per key (bounded
    by SINGLE_PARTITION_DISTINCT_LIMIT) and range buckets.
    """
    spark = hist.sparkSession
    small_keys = [k for k, d in distinct_per_key.items() if d <= SINGLE_PARTITION_DISTINCT_LIMIT]
    large_keys = [k for k, d in distinct_per_key.items() if d > SINGLE_PARTITION_DISTINCT_LIMIT]
    parts: list[DataFrame] = []
    if small_keys:
        w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        small = hist.where(F.col(key).isin(small_keys))
        parts.append(small.select("*", *[F.sum(x).over(w).alias(f"cum_{x}") for x in weights]))
    for k in large_keys:
        parts.append(_bucketed_running_totals(hist.where(F.col(key) == k), key, order, weights, distinct_per_key[k]))
    if not parts:
        schema = T.StructType(
            hist.schema.fields + [T.StructField(f"cum_{x}", T.LongType(), True) for x in weights]
        )
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bucketed_running_totals(part: DataFrame, key: str, order: str, weights: list[str], distinct: int) -> DataFrame:
    buckets = max(2, min(MAX_BUCKETS, math.ceil(distinct / DISTINCT_PER_BUCKET)))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = part.agg(F.percentile_approx(F.col(order).cast("double"), probs, 10 * buckets)).first()[0] or []
    splits = sorted({float(c) for c in cuts if c is not None and not math.isnan(c)})
    splits = [-math.inf] + [s for s in splits if math.isfinite(s)] + [math.inf]
    bucketed = (
        Bucketizer(splits=splits, inputCol=order, outputCol="_bucket", handleInvalid="keep")
        .transform(part.withColumn(order, F.col(order).cast("double")))
        .withColumn("_bucket", F.col("_bucket").cast("int"))
    )
    # Bucket totals: one row per bucket, a bounded table summed in one place.
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(x).alias(f"_tot_{x}") for x in weights])
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_tot_{x}").over(wb), F.lit(0)).alias(f"_off_{x}") for x in weights]
    )
    w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = bucketed.select("*", *[F.sum(x).over(w).alias(f"_in_{x}") for x in weights])
    joined = within.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *[c for c in part.columns],
        *[(F.col(f"_off_{x}") + F.col(f"_in_{x}")).alias(f"cum_{x}") for x in weights],
    )


def rank_of(p: float, n: int) -> int:
    """ceil(p * n), computed exactly; at least 1."""
    frac = Fraction(p).limit_denominator(10**9)
    return max(1, -((-frac.numerator * n) // frac.denominator))


def values_at_ranks(hist: DataFrame, ranks: dict[str, list[int]], distinct: dict[str, int]) -> dict[str, dict[int, float]]:
    """Values at the given 1-based ranks of each column's ascending order.

    ``hist`` is a ``value_histogram``. Returns {column: {rank: value}}.
    """
    spark = hist.sparkSession
    wanted = [(c, int(r)) for c, rs in ranks.items() for r in rs]
    if not wanted:
        return {c: {} for c in ranks}
    cum = running_totals(hist.where(F.col("column_name").isin(list(ranks))), "column_name", "value", ["n"], {
        c: distinct.get(c, 0) for c in ranks if distinct.get(c, 0) > 0
    })
    targets = spark.createDataFrame(wanted, "column_name string, target long")
    hit = cum.join(
        F.broadcast(targets),
        (cum.column_name == targets.column_name)
        & (cum.cum_n - cum.n < targets.target)
        & (targets.target <= cum.cum_n),
    ).select(targets.column_name, targets.target, cum.value)
    out: dict[str, dict[int, float]] = {c: {} for c in ranks}
    for row in hit.collect():
        out[row.column_name][row.target] = row.value
    return out


def column_counts(hist: DataFrame) -> dict[str, tuple[int, int]]:
    """{column: (values, distinct values)} of a value histogram."""
    rows = hist.groupBy("column_name").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).collect()
    return {r.column_name: (int(r.total), int(r.distinct)) for r in rows}


def small_histogram(hist: DataFrame) -> dict[str, list[tuple[float, int]]] | None:
    """The histogram as {column: sorted [(value, n)]} if it has at most
    SMALL_HISTOGRAM_ROWS rows, else None (one job either way)."""
    rows = hist.limit(SMALL_HISTOGRAM_ROWS + 1).collect()
    if len(rows) > SMALL_HISTOGRAM_ROWS:
        return None
    out: dict[str, list[tuple[float, int]]] = {}
    for r in rows:
        out.setdefault(r.column_name, []).append((r.value, int(r.n)))
    for v in out.values():
        v.sort()
    return out


def values_at(sorted_counts: list[tuple[float, int]], ranks: list[int]) -> dict[int, float]:
    found, cum, i = {}, 0, 0
    for value, n in sorted_counts:
        cum += n
        while i < len(ranks) and ranks[i] <= cum:
            found[ranks[i]] = value
            i += 1
    return found


def _ranked_values(df: DataFrame, cols: list[str], want) -> tuple[dict[str, int], dict[str, dict[int, float]]]:
    """Counts per column and the values at the ranks ``want(n)`` asks for."""
    hist = value_histogram(df, cols)
    small = small_histogram(hist)
    if small is not None:
        counts = {c: sum(n for _, n in v) for c, v in small.items()}
        return counts, {c: values_at(v, sorted(set(want(counts[c])))) for c, v in small.items()}
    hist = hist.persist()
    try:
        cc = column_counts(hist)
        counts = {c: t for c, (t, _) in cc.items()}
        ranks = {c: sorted(set(want(t))) for c, t in counts.items()}
        return counts, values_at_ranks(hist, ranks, {c: d for c, (_, d) in cc.items()})
    finally:
        hist.unpersist()


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Value at rank ceil(p * n) of each column's n non-NULL, non-NaN values.

    Always an observed value; None for a column without values.
    """
    counts, found = _ranked_values(df, cols, lambda n: [rank_of(p, n) for p in probs])
    result: dict[str, list[float | None]] = {}
    for c in cols:
        if c not in counts:
            result[c] = [None] * len(probs)
        else:
            result[c] = [found[c].get(rank_of(p, counts[c])) for p in probs]
    return result


def interpolated_quantiles(df: DataFrame, col: str, probs: list[float]) -> tuple[int, list[float | None]]:
    """Linear-interpolated quantiles (position (n-1) p between neighbours), as box
    plots compute them. Returns (n, values)."""
    fracs = [Fraction(p).limit_denominator(10**9) for p in probs]

    def want(n: int) -> list[int]:
        return [r for f in fracs for r in (math.floor((n - 1) * f) + 1, math.ceil((n - 1) * f) + 1)]

    counts, found = _ranked_values(df, [col], want)
    if col not in counts:
        return 0, [None] * len(probs)
    n, at = counts[col], found[col]
    out = []
    for f in fracs:
        pos = (n - 1) * f
        lo, hi = at[math.floor(pos) + 1], at[math.ceil(pos) + 1]
        frac = float(pos - math.floor(pos))
        out.append(lo + frac * (hi - lo) if hi != lo else lo)
    return n, out


# The sketch runs this many times finer than the rank error a caller allows:
# percentile_approx's stated error is not a strict bound (a 1/10000 sketch was
# seen three ranks off where 0.0001 n allowed 2.9).
SKETCH_MARGIN = 10


def approx_quantiles(
    df: DataFrame, cols: list[str], probs: list[float], rel_error: float = 0.01
) -> dict[str, list[float | None]]:
    """Sketch quantiles (Greenwald-Khanna via ``percentile_approx``) in one pass,
    each an observed value within ``rel_error * n`` ranks of the target.

    NaN is turned into NULL first so that it is ignored.
    """
    accuracy = max(1, int(round(SKETCH_MARGIN / rel_error)))
    aggs = [
        F.percentile_approx(F.when(~F.isnan(col_of(c).cast("double")), col_of(c).cast("double")), probs, accuracy).alias(c)
        for c in cols
    ]
    row = df.agg(*aggs).first()
    out: dict[str, list[float | None]] = {}
    for c in cols:
        vals = row[c]
        out[c] = [None] * len(probs) if vals is None else [float(v) for v in vals]
    return out


def percentile_thresholds(
    df: DataFrame, cols: list[str], p: float = 0.7, *, exact: bool = True, rel_error: float = 0.0001
) -> DataFrame:
    """One row with the ``p`` quantile of each column (NaN ignored): exact
    (rank ceil(p n)) or from the finer sketch. Computed once, it can label any
    number of rows consistently."""
    found = exact_quantiles(df, cols, [p]) if exact else approx_quantiles(df, cols, [p], rel_error)
    ddl = ", ".join(f"`{c}` double" for c in cols)
    return df.sparkSession.createDataFrame([tuple(found[c][0] for c in cols)], ddl)
