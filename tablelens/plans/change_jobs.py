"""Applying the profile change feed to the purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens import schema as S
from tablelens.operators import changes, cleaning
from tablelens.session import scratch_path
from tablelens.sources.tables import read_table, table_path

UPDATES = "purchase_updates"


def repeated_update_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """update_ids delivered more than once, with CustomerID and delivery count."""
    return changes.repeated_deliveries(read_table(spark, folder, UPDATES))


def latest_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per customer: latest (changed_at, update_id) wins,
    deletes remove the customer."""
    return changes.latest_state(read_table(spark, folder, UPDATES), S.PROFILE_COLUMNS)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer profile with the period in which it was valid."""
    return changes.profile_versions(read_table(spark, folder, UPDATES), S.PROFILE_COLUMNS)


def customer_upsert_merge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """customer_purchases with the change feed merged in, written as a new version of the
    table (in a new folder unless ``output`` names one) and read back."""
    output = output or scratch_path(spark, "merged-purchases")
    return merge_feed_into_table(spark, table_path(folder, "customer_purchases"), read_table(spark, folder, UPDATES), output)


def merged_table_reclean(spark: SparkSession, folder: str) -> DataFrame:
    """The merged table imputed (exact medians over the merged rows) and cleaned."""
    merged = customer_upsert_merge(spark, folder)
    medians = cleaning.imputation_medians(merged, S.IMPUTED_COLUMNS, exact=True)
    return cleaning.drop_invalid(cleaning.impute_median(merged, medians), S.CRITICAL_COLUMNS)


def merge_feed_into_table(spark: SparkSession, table_path: str, updates: DataFrame, output_path: str) -> DataFrame:
    """Merge ``updates`` into the Parquet table at ``table_path`` and write the
    result to ``output_path`` (a new version; the table being read is never
    overwritten in place). Returns the written table, read back."""
    table = spark.read.parquet(table_path).select(*S.PURCHASE_COLUMNS)
    changes.upsert_merge(table, updates, S.PROFILE_COLUMNS).write.parquet(output_path)
    return spark.read.parquet(output_path)


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.
_PROFILE = ", ".join(S.PROFILE_COLUMNS)
LATEST_CUSTOMER_STATE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchase_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY changed_at DESC, update_id DESC) AS rn FROM d)
SELECT CustomerID, {_PROFILE}, CAST(changed_at AS TIMESTAMP) AS changed_at, update_id FROM r WHERE rn = 1 AND op <> 'delete'
"""
PROFILE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchase_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerID, changed_at ORDER BY update_id DESC) AS rn FROM d),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY CustomerID ORDER BY changed_at) AS valid_to FROM r WHERE rn = 1)
SELECT CustomerID, {_PROFILE}, update_id, CAST(changed_at AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to
FROM v WHERE op <> 'delete'
"""
REPEATED_UPDATE_DELIVERIES_SQL = """
SELECT update_id, any_value(CustomerID) AS CustomerID, CAST(count(*) AS BIGINT) AS deliveries
FROM purchase_updates GROUP BY update_id HAVING count(*) > 1
"""
CUSTOMER_UPSERT_MERGE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchase_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY changed_at DESC, update_id DESC) AS rn FROM d)
SELECT * FROM customer_purchases WHERE CustomerID NOT IN (SELECT CustomerID FROM purchase_updates)
UNION ALL
SELECT CustomerID, {_PROFILE} FROM r WHERE rn = 1 AND op <> 'delete'
"""
MERGED_TABLE_RECLEAN_SQL = f"""
WITH merged AS ({CUSTOMER_UPSERT_MERGE_SQL}),
m AS (SELECT CAST(quantile_disc(SpendingScore, 0.5) AS DOUBLE) AS ms,
             CAST(quantile_disc(TotalPurchases, 0.5) AS DOUBLE) AS mt FROM merged)
SELECT CustomerID, Age, Gender, AnnualIncome,
       CASE WHEN SpendingScore IS NULL OR SpendingScore = 0 THEN m.ms ELSE CAST(SpendingScore AS DOUBLE) END
         AS SpendingScore,
       PurchaseCategory,
       CASE WHEN TotalPurchases IS NULL OR TotalPurchases = 0 THEN m.mt ELSE CAST(TotalPurchases AS DOUBLE) END
         AS TotalPurchases,
       PurchaseAmount, BloodPressure
FROM merged, m
WHERE Age IS NOT NULL AND Age <> 0 AND AnnualIncome IS NOT NULL AND AnnualIncome <> 0
  AND PurchaseAmount IS NOT NULL AND PurchaseAmount <> 0
"""
