"""Table profiling: schema, NULL and zero census, typed describe, value counts.

Every census is one aggregate over the table: all columns are read in a single
pass, then the one-row result is unpivoted to a row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import is_numeric, sql_type_name
from tablelens.operators.ranking import ranked


def _q(name: str) -> str:
    return f"`{name}`"


def _per_column(agg: DataFrame, cols: list[str], field: str) -> DataFrame:
    """Turn a one-row aggregate with one BIGINT per column into rows of
    (column_name, ``field``)."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("bigint").alias(field)) for c in cols]
    return agg.select(F.inline(F.array(*structs)))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column_name, data_type (Spark SQL
    name). Reads no rows."""
    rows = [(i + 1, f.name, sql_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULLs per column, one pass. NaN and placeholder text are values."""
    cols = cols or df.columns
    agg = df.agg(*[F.count_if(F.col(_q(c)).isNull()).alias(c) for c in cols])
    return _per_column(agg, cols, "null_count")


def zero_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows equal to 0 per column, one pass (-0.0 counts; NULL and NaN do not)."""
    agg = df.agg(*[F.count_if(F.col(_q(c)) == 0).alias(c) for c in cols])
    return _per_column(agg, cols, "zero_count")


def quality_profile(df: DataFrame, zero_cols: list[str]) -> DataFrame:
    """Schema, row count, NULL count and zero count per column, from one pass.

    zero_count is NULL for columns not in ``zero_cols``.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(_q(c)).isNull()).alias(f"n__{c}"))
        if c in zero_cols:
            aggs.append(F.count_if(F.col(_q(c)) == 0).alias(f"z__{c}"))
    agg = df.agg(*aggs)
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = f.name
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(sql_type_name(f.dataType)).alias("data_type"),
                F.col("__rows").cast("bigint").alias("row_count"),
                F.col(_q(f"n__{c}")).cast("bigint").alias("null_count"),
                (F.col(_q(f"z__{c}")) if c in zero_cols else F.lit(None)).cast("bigint").alias("zero_count"),
            )
        )
    return agg.select(F.inline(F.array(*structs)))


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Typed summary per column from one pass: value_count, mean, stddev (sample),
    min_number, max_number for numeric columns; min_text, max_text for text
    columns (code point order). NaN sorts above every number and makes mean and
    stddev NaN."""
    cols = cols or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in cols:
        x = F.col(_q(c))
        aggs.append(F.count(x).alias(f"cnt__{c}"))
        if is_numeric(types[c]):
            xd = x.cast("double")
            aggs += [F.avg(xd).alias(f"avg__{c}"), F.stddev_samp(xd).alias(f"sd__{c}"),
                     F.min(xd).alias(f"min__{c}"), F.max(xd).alias(f"max__{c}")]
        else:
            xs = x.cast("string")
            aggs += [F.min(xs).alias(f"min__{c}"), F.max(xs).alias(f"max__{c}")]
    agg = df.agg(*aggs)
    structs = []
    for c in cols:
        num = is_numeric(types[c])
        null_d = F.lit(None).cast("double")
        null_s = F.lit(None).cast("string")
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(_q(f"cnt__{c}")).cast("bigint").alias("value_count"),
                (F.col(_q(f"avg__{c}")) if num else null_d).alias("mean"),
                (F.col(_q(f"sd__{c}")) if num else null_d).alias("stddev"),
                (F.col(_q(f"min__{c}")) if num else null_d).alias("min_number"),
                (F.col(_q(f"max__{c}")) if num else null_d).alias("max_number"),
                (null_s if num else F.col(_q(f"min__{c}"))).alias("min_text"),
                (null_s if num else F.col(_q(f"max__{c}"))).alias("max_text"),
            )
        )
    return agg.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency of each distinct non-NULL value of each column, with rank 1 for
    the most frequent (ties by value in code point order).

    One scan: values of all columns are stacked and counted together (partial
    aggregation before the shuffle). Ranks come from ``ranking.ranked``: a
    window per column when its distinct values are few, range-partitioned
    ranking otherwise.
    """
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))
    return ranked(counts, "column_name", [F.desc("value_count"), F.asc("value")])


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a stated order (ascending, NULL first), with rank.

    A top-n sort: each task keeps n rows, so nothing is fully sorted.
    """
    order_by = order_by or df.columns
    order = [F.asc_nulls_first(_q(c)) for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *[_q(c) for c in df.columns])


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order (a numeric id included)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
