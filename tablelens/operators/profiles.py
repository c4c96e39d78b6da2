"""Tables that hold several rows of one customer: the fullest row, and rows that differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import is_missing


def missing_values(df: DataFrame, columns: list[str], zero_is_missing: list[str]) -> Column:
    """How many of ``columns`` are NULL or NaN, or 0 where that stands for a missing value."""

    def missing(c: str) -> Column:
        found = is_missing(c) if c in zero_is_missing else F.col(c).isNull()
        return found | F.isnan(c) if df.schema[c].dataType.typeName() in ("double", "float") else found

    return reduce(lambda a, b: a + b, [F.coalesce(missing(c), F.lit(True)).cast("int") for c in columns])


def fullest_rows(df: DataFrame, key: str, missing: Column) -> DataFrame:
    """One row for each key, unchanged: that with the fewest missing values, of several the least
    in column order. One aggregate, so a key with many rows costs one row per task."""
    best = F.min(F.struct(missing.alias("_missing"), F.struct(*df.columns).alias("row")))
    return df.groupBy(key).agg(best.alias("best")).select("best.row.*")


def conflicting_rows(df: DataFrame, key: str) -> DataFrame:
    """All rows of the keys whose rows are not all equal."""
    row = F.struct(*df.columns)
    spread = df.groupBy(key).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    return df.join(spread.where(~F.col("least").eqNullSafe(F.col("greatest"))).select(key), key, "left_semi").select(*df.columns)
