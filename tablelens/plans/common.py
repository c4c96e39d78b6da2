"""Shared steps of the purchase jobs: the raw, imputed and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens import schema as S
from tablelens.operators import cleaning
from tablelens.sources.tables import read_table

PURCHASES = "customer_purchases"


def raw_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PURCHASES)


def imputed_table(raw: DataFrame, *, exact: bool = True, rel_error: float = 0.01) -> tuple[DataFrame, dict]:
    """Impute SpendingScore and TotalPurchases with medians of ``raw`` (zeros
    included). Returns the imputed frame and the medians used."""
    medians = cleaning.imputation_medians(raw, S.IMPUTED_COLUMNS, exact=exact, rel_error=rel_error)
    return cleaning.impute_median(raw, medians), medians


def clean_from_raw(raw: DataFrame, *, exact: bool = True, rel_error: float = 0.01) -> DataFrame:
    """The clean table: imputed, then rows with a missing critical value dropped."""
    imputed, _ = imputed_table(raw, exact=exact, rel_error=rel_error)
    return cleaning.drop_invalid(imputed, S.CRITICAL_COLUMNS)


def clean_purchases(spark: SparkSession, folder: str, *, exact: bool = True) -> DataFrame:
    """The clean table other jobs start from (exact imputation medians)."""
    return clean_from_raw(raw_purchases(spark, folder), exact=exact)


def one_row(spark: SparkSession, values: dict, ddl: str) -> DataFrame:
    """A one-row frame of computed statistics with the given schema."""
    return spark.createDataFrame([tuple(values.values())], ddl)


# Reference SQL (DuckDB dialect) for the shared tables, used to test the jobs.
# quantile_disc(x, p) is the value at rank ceil(p n) of the non-NULL values.
IMPUTED_SQL = """
SELECT CustomerID, Age, Gender, AnnualIncome,
       CASE WHEN SpendingScore IS NULL OR SpendingScore = 0 THEN m.ms
            ELSE CAST(SpendingScore AS DOUBLE) END AS SpendingScore,
       PurchaseCategory,
       CASE WHEN TotalPurchases IS NULL OR TotalPurchases = 0 THEN m.mt
            ELSE CAST(TotalPurchases AS DOUBLE) END AS TotalPurchases,
       PurchaseAmount, BloodPressure
FROM customer_purchases, (
  SELECT CAST(quantile_disc(SpendingScore, 0.5) AS DOUBLE) AS ms,
         CAST(quantile_disc(TotalPurchases, 0.5) AS DOUBLE) AS mt
  FROM customer_purchases
) AS m
"""

CLEAN_SQL = f"""
SELECT * FROM ({IMPUTED_SQL}) AS imputed
WHERE Age IS NOT NULL AND Age <> 0
  AND AnnualIncome IS NOT NULL AND AnnualIncome <> 0
  AND PurchaseAmount IS NOT NULL AND PurchaseAmount <> 0
"""


def with_clean(body: str) -> str:
    """Reference SQL ``body`` that reads the clean table as ``clean``."""
    return f"WITH clean AS ({CLEAN_SQL})\n{body}"
