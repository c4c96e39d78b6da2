"""Missing-value imputation and invalid-row removal.

The cleaning keeps the analysis' conventions: NULL and zero both mean
"missing"; the imputation median is taken over the raw values, zeros included;
rows whose critical columns are missing are dropped, while negatives and NaN
stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import is_missing, is_valid_value
from tablelens.operators import quantiles as Q


def imputation_medians(df: DataFrame, cols: list[str], *, exact: bool = True, rel_error: float = 0.01) -> dict[str, float | None]:
    """Median of each column over its non-NULL values, zeros included.

    ``exact`` gives the value at rank ceil(n/2); otherwise a sketch with rank
    error ``rel_error * n``. None for a column with no values.
    """
    if exact:
        found = Q.exact_quantiles(df, cols, [0.5])
    else:
        found = Q.approx_quantiles(df, cols, [0.5], rel_error)
    return {c: found[c][0] for c in cols}


def impute_median(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replace NULL or zero by the given median; imputed columns become DOUBLE.

    A column whose median is None (no values) stays NULL. The column order of
    ``df`` is kept.
    """
    replaced = {
        c: F.when(is_missing(F.col(c)), F.lit(m).cast("double")).otherwise(F.col(c).cast("double"))
        for c, m in medians.items()
    }
    return df.withColumns(replaced)


def valid_row(cols: list[str]) -> Column:
    """True when every column is present and not zero."""
    return reduce(lambda a, b: a & b, [is_valid_value(F.col(c)) for c in cols])


def drop_invalid(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows whose ``cols`` are all non-NULL and not zero (one filter)."""
    return df.where(valid_row(cols))


def invalid_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """The rows ``drop_invalid`` removes, with ``bad_columns``: the names among
    ``cols``, in order, whose value is NULL or zero."""
    bad = F.filter(
        F.array(*[F.when(is_missing(F.col(c)), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    return df.where(~valid_row(cols)).withColumn("bad_columns", bad)


def cleaning_audit(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: rows_before, rows_removed, rows_kept, from a single aggregate."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(valid_row(cols)).alias("rows_kept"),
    )
    return agg.select(
        F.col("rows_before").cast("bigint").alias("rows_before"),
        (F.col("rows_before") - F.col("rows_kept")).cast("bigint").alias("rows_removed"),
        F.col("rows_kept").cast("bigint").alias("rows_kept"),
    )


def invalid_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: invalid_count (NULL or zero) and has_invalid, from one aggregate."""
    agg = df.agg(*[F.count_if(is_missing(F.col(c))).alias(c) for c in cols])
    long = agg.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("invalid_count")) for c in cols]))
    )
    return long.select(
        "column_name",
        F.col("invalid_count").cast("bigint").alias("invalid_count"),
        (F.col("invalid_count") > 0).alias("has_invalid"),
    )
