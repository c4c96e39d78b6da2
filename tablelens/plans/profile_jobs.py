"""Profiling of the raw purchase table: the first look the analysis takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens import schema as S
from tablelens.operators import cleaning, profiling, stats
from tablelens.plans.common import raw_purchases


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: position, type, row count, NULL count and, for the four
    zero-as-missing columns, zero count. One pass over the table."""
    return profiling.quality_profile(raw_purchases(spark, folder), S.ZERO_CENSUS_COLUMNS)


def schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name and Spark SQL type of each column."""
    return profiling.schema_profile(raw_purchases(spark, folder))


def null_counts_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column over all rows."""
    return profiling.null_counts(raw_purchases(spark, folder))


def zero_counts_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Zeros in SpendingScore, TotalPurchases, PurchaseAmount and AnnualIncome."""
    return profiling.zero_counts(raw_purchases(spark, folder), S.ZERO_CENSUS_COLUMNS)


def invalid_value_census(spark: SparkSession, folder: str) -> DataFrame:
    """NULL-or-zero counts of the three critical columns, with a flag."""
    return cleaning.invalid_counts(raw_purchases(spark, folder), S.CRITICAL_COLUMNS)


def typed_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Typed count, mean, stddev, min and max of every column."""
    return profiling.describe(raw_purchases(spark, folder))


def first_rows_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by CustomerID, then the other columns."""
    return profiling.preview(raw_purchases(spark, folder), n)


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and rank of each Gender and PurchaseCategory value."""
    return profiling.value_counts(raw_purchases(spark, folder), S.CATEGORICAL_COLUMNS)


def raw_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlation of all numeric columns of the raw table."""
    raw = raw_purchases(spark, folder)
    return stats.corr_matrix(raw, profiling.numeric_columns(raw))


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.
def _unpivot_sql(cols: list[str], select: str, expr: str) -> str:
    parts = [f"SELECT '{c}' AS column_name, {expr.format(c=c)} FROM customer_purchases" for c in cols]
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_BY_COLUMN_SQL = _unpivot_sql(
    S.PURCHASE_COLUMNS, "", "CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count"
)
ZERO_COUNTS_BY_COLUMN_SQL = _unpivot_sql(
    S.ZERO_CENSUS_COLUMNS, "", "CAST(count(*) FILTER (WHERE {c} = 0) AS BIGINT) AS zero_count"
)
INVALID_VALUE_CENSUS_SQL = _unpivot_sql(
    S.CRITICAL_COLUMNS, "",
    "CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} = 0) AS BIGINT) AS invalid_count, "
    "count(*) FILTER (WHERE {c} IS NULL OR {c} = 0) > 0 AS has_invalid",
)
CATEGORY_VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'Gender' AS column_name, Gender AS value FROM customer_purchases WHERE Gender IS NOT NULL
  UNION ALL
  SELECT 'PurchaseCategory', PurchaseCategory FROM customer_purchases WHERE PurchaseCategory IS NOT NULL
), c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS value_count FROM v GROUP BY ALL)
SELECT column_name, value, value_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value) AS INT) AS rank
FROM c
"""
FIRST_ROWS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CustomerID, Age NULLS FIRST, Gender NULLS FIRST, AnnualIncome NULLS FIRST,
            SpendingScore NULLS FIRST, PurchaseCategory NULLS FIRST, TotalPurchases NULLS FIRST,
            PurchaseAmount NULLS FIRST, BloodPressure NULLS FIRST) AS INT) AS rank, *
FROM customer_purchases
ORDER BY CustomerID, Age NULLS FIRST, Gender NULLS FIRST, AnnualIncome NULLS FIRST, SpendingScore NULLS FIRST,
         PurchaseCategory NULLS FIRST, TotalPurchases NULLS FIRST, PurchaseAmount NULLS FIRST, BloodPressure NULLS FIRST
LIMIT 5
"""


def _describe_sql() -> str:
    parts = []
    for name, dtype in S.PURCHASE_FIELDS:
        if name in S.CATEGORICAL_COLUMNS:
            parts.append(
                f"SELECT '{name}' AS column_name, CAST(count({name}) AS BIGINT) AS value_count, "
                f"CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, "
                f"CAST(NULL AS DOUBLE) AS max_number, min({name}) AS min_text, max({name}) AS max_text "
                f"FROM customer_purchases"
            )
        else:
            x = f"CAST({name} AS DOUBLE)"
            parts.append(
                f"SELECT '{name}' AS column_name, CAST(count({name}) AS BIGINT) AS value_count, avg({x}) AS mean, "
                f"stddev_samp({x}) AS stddev, min({x}) AS min_number, max({x}) AS max_number, "
                f"CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM customer_purchases"
            )
    return "\nUNION ALL\n".join(parts)


TYPED_DESCRIBE_SQL = _describe_sql()
RAW_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, CAST({i + 1} AS INT) AS position, "
    f"'{'BIGINT' if name == 'CustomerID' else 'STRING' if name in S.CATEGORICAL_COLUMNS else 'DOUBLE' if name == 'PurchaseAmount' else 'INT'}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE {name} = 0) AS BIGINT)" if name in S.ZERO_CENSUS_COLUMNS else "CAST(NULL AS BIGINT)")
    + " AS zero_count FROM customer_purchases"
    for i, (name, _) in enumerate(S.PURCHASE_FIELDS)
)
