"""Jobs on the purchase table as a whole: one spelling for each category, spending by group,
a CSV copy that loads without loss, and the drift of new export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators.drift import drift
from tablelens.operators.spellings import replaced_spellings, unify_spellings
from tablelens.plans.common import clean_from_raw, raw_purchases
from tablelens.plans.feed_jobs import load_feed
from tablelens.session import deliver, materialize, scratch_path
from tablelens.sources.incremental import read_ledger, read_loaded_rows
from tablelens.sources.tables import csv_scan, write_csv

DRIFT_COLUMNS = ["Age", "AnnualIncome", "SpendingScore", "TotalPurchases", "PurchaseAmount", "BloodPressure"]


def unified_spellings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The purchase table with one spelling for each gender and category. The list of
    ``replaced_spellings`` with their row counts is written to ``output`` (a new folder by default)."""
    raw = raw_purchases(spark, folder)
    written = deliver(spark, "unified-spellings", {"replaced_spellings": replaced_spellings(raw, S.CATEGORICAL_COLUMNS)}, output)
    return unify_spellings(raw, S.CATEGORICAL_COLUMNS, spark.read.parquet(f"{written}/replaced_spellings")).select(*S.PURCHASE_COLUMNS)


def spend_by_category_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and spending per category and gender, with subtotals and a grand total. ``level``
    says what a row is grouped by, as a missing category or gender is a group too."""
    clean = clean_from_raw(unified_spellings(spark, folder))
    amount = F.when(~F.isnan("PurchaseAmount"), F.col("PurchaseAmount"))
    # one row for each customer in a group first: the grouping sets then copy fewer rows
    keys = ["PurchaseCategory", "Gender"]
    each = clean.groupBy(*keys, "CustomerID").agg(F.count("*").alias("n"), F.sum(amount).alias("total"), F.count(amount).alias("known"))
    levels = each.groupingSets([keys, ["PurchaseCategory"], ["Gender"], []], *keys).agg(
        F.grouping_id().alias("id"), F.sum("n").alias("row_count"), F.countDistinct("CustomerID").alias("customers"), F.sum("total").alias("total_amount"), F.sum("known").alias("known")
    )
    # without rows there is no grand total either
    names = F.element_at(F.array(*[F.lit(x) for x in ("both", "category", "gender", "all")]), F.col("id").cast("int") + 1)
    return levels.where("row_count > 0").select(
        names.alias("level"), *keys, "row_count", "customers", "total_amount", F.when(F.col("known") > 0, F.col("total_amount") / F.col("known")).alias("mean_amount")
    )


def csv_table_reload(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the purchase table as CSV and load it again by its header, with the types of the
    numeric columns inferred. ``path`` is a new folder (one is taken by default)."""
    path = path or scratch_path(spark, "purchases-csv")
    marker = write_csv(raw_purchases(spark, folder).select(*S.PURCHASE_COLUMNS), path)
    loaded = csv_scan(spark, path, null_value=marker, text_columns=S.CATEGORICAL_COLUMNS)
    return loaded.select(*[F.col(c).cast(t).alias(c) for c, t in S.PURCHASE_FIELDS])


def export_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each loaded export file's numeric columns are from the purchase table."""
    store = load_feed(spark, folder)
    files = materialize(read_ledger(spark, store).where("status = 'loaded'").select("file_id"))
    return drift(files, read_loaded_rows(spark, store), raw_purchases(spark, folder), DRIFT_COLUMNS, "file_id")
