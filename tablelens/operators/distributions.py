"""Distribution aggregates behind the charts: histograms, kernel density
curves, box-plot numbers and scatter point sets, over the whole input.

Bounds (min, max, stddev) come from one aggregate and are fed back as
literals; the per-row work is a bin index or a fixed grid of kernel terms,
summed with partial aggregation, so no values are gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators import quantiles as Q

# exp(-z * z / 2) is exactly 0 as a double beyond this many bandwidths, so terms
# further from a grid point need not be computed.
KERNEL_REACH = 39.0


def finite_values(df: DataFrame, col: str) -> DataFrame:
    """One column ``v`` (DOUBLE) of the non-NULL, non-NaN values of ``col``."""
    v = F.col(col).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def bin_index(v: Column, lo, width, bins) -> Column:
    """0-based bin of ``v`` for equal-width bins from ``lo``: the bin with
    lower <= v < upper (edges computed as lo + i * width, the last bin closed).
    ``lo``, ``width`` and ``bins`` may be numbers or columns."""
    lo, width, bins = (x if isinstance(x, Column) else F.lit(x) for x in (lo, width, bins))
    i = F.least(F.floor((v - lo) / width), bins - 1).cast("int")
    i = F.when(v < lo + i * width, i - 1).otherwise(i)
    i = F.when((i < bins - 1) & (v >= lo + (i + 1) * width), i + 1).otherwise(i)
    return F.greatest(F.lit(0), F.least(i, bins - 1))


def _stacked_values(df: DataFrame, specs: list[tuple[str, str, int]]) -> DataFrame:
    """(series, v) for every non-NULL, non-NaN value of every series, one scan."""
    items = F.array(*[F.struct(F.lit(name).alias("series"), F.col(col).cast("double").alias("v"))
                      for name, col, _ in specs])
    return df.select(F.inline(items)).where(F.col("v").isNotNull() & ~F.isnan("v"))


def _bounds(df: DataFrame, specs: list[tuple[str, str, int]]) -> dict[str, dict]:
    """n, min, max and sample stddev of each series' values, in one aggregate."""
    aggs = []
    for i, (_, col, _) in enumerate(specs):
        v = F.col(col).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.stddev_samp(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {name: {"n": row[f"n{i}"], "lo": row[f"lo{i}"], "hi": row[f"hi{i}"], "s": row[f"s{i}"]}
            for i, (name, _, _) in enumerate(specs)}


def histograms(df: DataFrame, specs: list[tuple[str, str, int]]) -> DataFrame:
    """Equal-width histograms of several columns of one table: ``specs`` holds
    (series, column, bins). Two passes over the table whatever the number of
    series: one for the bounds, one counting every series' bins together.

    Columns: series, bin, lower, upper, bin_count. Empty bins are kept; a series
    without values has no rows; a constant series is widened by 0.5 each way.
    """
    spark = df.sparkSession
    ddl = "series string, bin int, lower double, upper double, bin_count bigint"
    bounds = _bounds(df, specs)
    edges = {}
    for name, _, bins in specs:
        b = bounds[name]
        if b["lo"] is None:
            continue
        lo, hi = float(b["lo"]), float(b["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[name] = (lo, (hi - lo) / bins, bins)
    if not edges:
        return spark.createDataFrame([], ddl)
    # Per-series edges as a small table (one row per series) joined by name.
    consts = spark.createDataFrame([(k, lo, w, b) for k, (lo, w, b) in edges.items()],
                                   "series string, lo double, width double, bins int")
    vals = _stacked_values(df, [sp for sp in specs if sp[0] in edges]).join(F.broadcast(consts), "series")
    index = bin_index(F.col("v"), F.col("lo"), F.col("width"), F.col("bins"))
    counts = vals.groupBy("series", index.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # One row per series and bin: a table of a fixed, small size.
    grid = spark.createDataFrame(
        [(name, i, lo + i * width, lo + (i + 1) * width) for name, (lo, width, bins) in edges.items() for i in range(bins)],
        "series string, bin int, lower double, upper double",
    )
    return grid.join(counts, ["series", "bin"], "left").select(
        "series", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("bin_count")
    )


def histogram(df: DataFrame, col: str, bins: int = 30, series: str | None = None) -> DataFrame:
    """Equal-width histogram of one column (see ``histograms``)."""
    return histograms(df, [(series or col, col, bins)])


def kdes(df: DataFrame, specs: list[tuple[str, str, int]], grid: int = 200) -> DataFrame:
    """Gaussian kernel density curves of several columns of one table on
    ``grid`` even points from each series' min to max; ``specs`` holds (series,
    column, histogram bins).

    Bandwidth h = s * n^(-1/5) (s the sample stddev). ``scaled_count`` is the
    density times n times the histogram bin width, to overlay the counts. Values
    are reduced to distinct values with multiplicity in one pass for all series;
    each distinct value then adds its kernel term to the grid points within
    KERNEL_REACH bandwidths, and the terms are summed per grid point with
    partial aggregation. A series with fewer than two values or a zero stddev has
    no rows.
    """
    spark = df.sparkSession
    ddl = "series string, point int, x double, density double, scaled_count double"
    bounds = _bounds(df, specs)
    params = {}
    for name, _, bins in specs:
        b = bounds[name]
        n, sd = int(b["n"] or 0), b["s"]
        if n < 2 or sd is None or sd == 0 or math.isnan(sd) or math.isinf(sd):
            continue
        lo, hi = float(b["lo"]), float(b["hi"])
        h = float(sd) * n ** (-1.0 / 5.0)
        params[name] = {"lo": lo, "step": (hi - lo) / (grid - 1), "h": h, "norm": n * h * math.sqrt(2.0 * math.pi),
                        "scale": n * (hi - lo) / bins}
    if not params:
        return spark.createDataFrame([], ddl)
    # Per-series constants as a small table joined by series name (bounded by
    # the number of series).
    consts = spark.createDataFrame(
        [(k, p["lo"], p["step"], p["h"], p["norm"], p["scale"]) for k, p in params.items()],
        "series string, lo double, step double, h double, norm double, scale double",
    )
    distinct = (
        _stacked_values(df, [sp for sp in specs if sp[0] in params])
        .groupBy("series", "v").agg(F.count(F.lit(1)).alias("m"))
        .join(F.broadcast(consts), "series")
    )
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - reach - F.col("lo")) / F.col("step")))
    last = F.least(F.lit(grid - 1), F.floor((F.col("v") + reach - F.col("lo")) / F.col("step")))
    spans = distinct.select("series", "v", "m", "lo", "step", "h",
                            first.cast("int").alias("a"), last.cast("int").alias("b")).where("a <= b")
    points = spans.select("series", "v", "m", "lo", "step", "h", F.explode(F.sequence("a", "b")).alias("point"))
    z = (F.col("lo") + F.col("point") * F.col("step") - F.col("v")) / F.col("h")
    terms = points.groupBy("series", "point").agg(F.sum(F.col("m") * F.exp(-(z * z) / 2.0)).alias("total"))
    # Every (series, grid point): a table of series x grid rows.
    full = spark.createDataFrame(
        [(k, j, p["lo"], p["step"], p["norm"], p["scale"]) for k, p in params.items() for j in range(grid)],
        "series string, point int, lo double, step double, norm double, scale double",
    )
    out = full.join(terms, ["series", "point"], "left")
    density = F.coalesce(F.col("total"), F.lit(0.0)) / F.col("norm")
    return out.select(
        "series", "point", (F.col("lo") + F.col("point") * F.col("step")).alias("x"), density.alias("density"),
        (density * F.col("scale")).alias("scaled_count"),
    )


def kde(df: DataFrame, col: str, grid: int = 200, bins: int = 30, series: str | None = None) -> DataFrame:
    """Kernel density curve of one column (see ``kdes``)."""
    return kdes(df, [(series or col, col, bins)], grid)


def box_stats(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """Box-plot numbers of ``col``: interpolated quartiles, whiskers at the
    furthest values within ``whis`` IQR of the box, and each distinct outlier
    with its count. Columns: item, value, value_count."""
    spark = df.sparkSession
    ddl = "item string, value double, value_count bigint"
    n, (q1, med, q3) = Q.interpolated_quantiles(df, col, [0.25, 0.5, 0.75])
    if n == 0:
        return spark.createDataFrame([], ddl)
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - whis * iqr, q3 + whis * iqr
    vals = finite_values(df, col)
    w = vals.agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("wl"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("wh"),
    ).first()
    summary = spark.createDataFrame(
        [("q1", q1, None), ("median", med, None), ("q3", q3, None),
         ("whisker_low", w["wl"], None), ("whisker_high", w["wh"], None)], ddl
    )
    outliers = (
        vals.where((F.col("v") < F.lit(w["wl"])) | (F.col("v") > F.lit(w["wh"])))
        .groupBy("v").agg(F.count(F.lit(1)).alias("value_count"))
        .select(F.lit("outlier").alias("item"), F.col("v").alias("value"), F.col("value_count").cast("bigint"))
    )
    return summary.unionByName(outliers)


def scatter_points(
    df: DataFrame, x: str, y: str, series: str, key: str, hue: str | None = None
) -> DataFrame:
    """Every row whose x and y are both non-NULL and not NaN, as (series, key,
    x, y, hue)."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    ok = xd.isNotNull() & ~F.isnan(xd) & yd.isNotNull() & ~F.isnan(yd)
    return df.where(ok).select(
        F.lit(series).alias("series"), F.col(key).alias(key), xd.alias("x"), yd.alias("y"),
        (F.col(hue) if hue else F.lit(None)).cast("string").alias("hue"),
    )
