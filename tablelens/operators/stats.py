"""Column statistics, ranges, correlations and class counts, each one aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col_of
from tablelens.operators.quantiles import SKETCH_MARGIN


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def pearson_expr(x: str | Column, y: str | Column) -> tuple[Column, Column]:
    """(n_pairs, r) aggregate expressions over rows where both are non-NULL and
    not NaN. r is NULL for fewer than two pairs or a constant side, never an
    error. The co-moments are Spark's numerically stable central-moment sums."""
    xd, yd = col_of(x).cast("double"), col_of(y).cast("double")
    ok = _finite(xd) & _finite(yd)
    xv, yv = F.when(ok, xd), F.when(ok, yd)
    n = F.count_if(ok)
    sxy = F.regr_sxy(yv, xv)
    sxx = F.regr_sxx(yv, xv)
    syy = F.regr_syy(yv, xv)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return n, r


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n_pairs and Pearson r of two columns, NULL and NaN dropped pairwise."""
    n, r = pearson_expr(x, y)
    return df.agg(n.cast("bigint").alias("n_pairs"), r.alias("r"))


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long-form correlation matrix (x, y, r, n_pairs) of every ordered pair,
    diagonal included, from one scan.

    Each row is stacked into one record per unordered pair and the records are
    aggregated by pair (partial aggregation first, so the shuffle carries one
    row per pair per task). This keeps the aggregate small enough for
    generated code however many columns there are.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 F.col(cols[i]).cast("double").alias("a"), F.col(cols[j]).cast("double").alias("b"))
        for i, j in pairs
    ])))
    ok = _finite(F.col("a")) & _finite(F.col("b"))
    av, bv = F.when(ok, F.col("a")), F.when(ok, F.col("b"))
    per_pair = stacked.groupBy("i", "j").agg(
        F.count_if(ok).alias("n"), F.regr_sxy(bv, av).alias("sxy"), F.regr_sxx(bv, av).alias("sxx"),
        F.regr_syy(bv, av).alias("syy"),
    )
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    r = F.when(F.col("i") == F.col("j"), F.when(F.col("sxx") > 0, F.lit(1.0))).otherwise(r)
    names = F.array(*[F.lit(c) for c in cols])
    forward = F.struct(F.col("i").alias("a"), F.col("j").alias("b"))
    mirrored = F.struct(F.col("j").alias("a"), F.col("i").alias("b"))
    both = per_pair.select(
        F.inline(F.when(F.col("i") == F.col("j"), F.array(forward)).otherwise(F.array(forward, mirrored))),
        r.alias("r"), F.col("n").cast("bigint").alias("n_pairs"),
    )
    return both.select(
        F.element_at(names, F.col("a") + 1).alias("x"), F.element_at(names, F.col("b") + 1).alias("y"),
        "r", "n_pairs",
    )


def value_range(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with min_<c> and max_<c> of each column (NULLs ignored)."""
    return df.agg(*[a for c in cols for a in (F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))])


def column_stats(df: DataFrame, col: str, median: Column | None = None) -> DataFrame:
    """One row: min, max, mean, median, sample variance and stddev of ``col``;
    no rows when the table has no such column (it is optional).

    ``median`` defaults to a sketch within 0.01% of rank; pass a literal for an
    exact one.
    """
    if col not in df.columns:
        return df.sparkSession.createDataFrame(
            [], "min_value double, max_value double, mean double, median double, variance double, stddev double"
        )
    x = F.col(col)
    med = median if median is not None else F.percentile_approx(x, 0.5, 10000 * SKETCH_MARGIN)
    return df.agg(
        F.min(x).alias("min_value"), F.max(x).alias("max_value"), F.avg(x.cast("double")).alias("mean"),
        med.alias("median"), F.var_samp(x.cast("double")).alias("variance"), F.stddev_samp(x.cast("double")).alias("stddev"),
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (partial aggregation before the shuffle)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: row_count of the table (or filter)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
