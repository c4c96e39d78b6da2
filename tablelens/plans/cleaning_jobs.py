"""Imputation, cleaning and the segment query over the purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators import cleaning, query
from tablelens.operators import quantiles as Q
from tablelens.plans.common import (
    CLEAN_SQL,
    IMPUTED_SQL,
    clean_from_raw,
    clean_purchases,
    imputed_table,
    one_row,
    raw_purchases,
    with_clean,
)

# The analysis' segment: young customers with a high spending score.
SEGMENT_SQL = "SELECT Age, SpendingScore FROM customers WHERE Age < 50 AND SpendingScore > 100"
SEGMENT_VIEW = "customers"


def median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with NULL or zero SpendingScore / TotalPurchases replaced by the
    exact raw median (zeros included in the median); both columns DOUBLE."""
    imputed, _ = imputed_table(raw_purchases(spark, folder), exact=True)
    return imputed


def approx_imputation_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch medians (1% rank error) of SpendingScore and TotalPurchases."""
    m = cleaning.imputation_medians(raw_purchases(spark, folder), S.IMPUTED_COLUMNS, exact=False, rel_error=0.01)
    return one_row(spark, {"s": m["SpendingScore"], "p": m["TotalPurchases"]},
                   "spending_median double, purchases_median double")


def invalid_row_removal(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table: exact-median imputation, then rows with NULL or zero Age,
    AnnualIncome or PurchaseAmount dropped."""
    return clean_purchases(spark, folder, exact=True)


def purchase_cleaning(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The cleaning job as the analysis runs it: sketch medians (1% rank error)
    over the raw table, imputation, invalid-row removal.

    With ``output_path`` the clean table is written there as Parquet and read
    back, so later steps start from the written table.
    """
    clean = clean_from_raw(raw_purchases(spark, folder), exact=False, rel_error=0.01)
    if output_path is None:
        return clean
    clean.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_cleaning(spark: SparkSession, folder: str, output_path: str, *, exact: bool = False) -> DataFrame:
    """The cleaning job as an operational step: both medians are taken on the
    raw table before any row is dropped, the clean table is written to
    ``output_path`` (Parquet, replacing what is there), and the audit of rows
    before, removed and kept is returned, counted on the written table."""
    raw = raw_purchases(spark, folder)
    clean = clean_from_raw(raw, exact=exact, rel_error=0.01)
    clean.write.mode("overwrite").parquet(output_path)
    before = raw.count()
    kept = spark.read.parquet(output_path).count()
    return one_row(spark, {"b": before, "r": before - kept, "k": kept},
                   "rows_before bigint, rows_removed bigint, rows_kept bigint")


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before, removed and kept, from one aggregate over the raw table."""
    return cleaning.cleaning_audit(raw_purchases(spark, folder), S.CRITICAL_COLUMNS)


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the cleaning removes, with the critical columns at fault."""
    return cleaning.invalid_rows(raw_purchases(spark, folder), S.CRITICAL_COLUMNS)


def cleaning_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric attribute and stage (raw, clean): value_count, zero_count,
    mean and exact median over non-NULL, non-NaN values.

    Both stages go into one histogram of (stage and column, value) with their
    multiplicities; counts, zeros, means and the medians all come from it.
    """
    raw = raw_purchases(spark, folder)
    clean = clean_from_raw(raw, exact=True)
    cols = S.NUMERIC_ATTRIBUTES

    def stacked(df: DataFrame, stage: str) -> DataFrame:
        items = F.array(*[F.struct(F.lit(f"{stage}|{c}").alias("column_name"),
                                   F.col(c).cast("double").alias("value")) for c in cols])
        return df.select(F.inline(items))

    long = stacked(raw, "raw").unionByName(stacked(clean, "clean"))
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    hist = long.where(ok).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    small = Q.small_histogram(hist)
    if small is not None:
        sums = {k: {"total": sum(n for _, n in v), "zeros": sum(n for x, n in v if x == 0),
                    "weighted": sum(x * n for x, n in v)} for k, v in small.items()}
        medians = {k: Q.values_at(v, [Q.rank_of(0.5, sums[k]["total"])]) for k, v in small.items()}
    else:
        hist = hist.persist()
        try:
            sums = {
                r.column_name: r.asDict()
                for r in hist.groupBy("column_name").agg(
                    F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct"),
                    F.sum(F.when(F.col("value") == 0, F.col("n")).otherwise(0)).alias("zeros"),
                    F.sum(F.col("n") * F.col("value")).alias("weighted"),
                ).collect()
            }
            ranks = {k: [Q.rank_of(0.5, int(r["total"]))] for k, r in sums.items()}
            medians = Q.values_at_ranks(hist, ranks, {k: int(r["distinct"]) for k, r in sums.items()})
        finally:
            hist.unpersist()
    rows = []
    for stage in ("raw", "clean"):
        for c in cols:
            r = sums.get(f"{stage}|{c}")
            if r is None:
                rows.append((c, stage, 0, 0, None, None))
                continue
            n = int(r["total"])
            rows.append((c, stage, n, int(r["zeros"]), r["weighted"] / n, medians[f"{stage}|{c}"][Q.rank_of(0.5, n)]))
    return spark.createDataFrame(
        rows, "column_name string, stage string, value_count bigint, zero_count bigint, mean double, median double"
    )


def young_high_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Age and SpendingScore of clean rows with Age < 50 and SpendingScore > 100,
    run as SQL over the clean table registered as ``customers``."""
    return query.sql_query(clean_purchases(spark, folder), SEGMENT_VIEW, SEGMENT_SQL)


def top_score_order():
    return [F.desc_nulls_last("SpendingScore"), F.asc("CustomerID"), F.asc_nulls_last("Age")]


def top_score_fallback(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k clean rows with the highest SpendingScore (ties by CustomerID, Age)."""
    top = query.top_k(clean_purchases(spark, folder), top_score_order(), k)
    return top.select("rank", "CustomerID", "Age", "SpendingScore")


def segment_with_fallback(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The young high-scorer segment, or the top ``k`` scores when it is empty."""
    clean = clean_purchases(spark, folder)
    return query.segment_or_top_k(
        clean, "Age < 50 AND SpendingScore > 100", ["Age", "SpendingScore"], top_score_order(), k
    )


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.
MEDIAN_IMPUTATION_SQL = IMPUTED_SQL
INVALID_ROW_REMOVAL_SQL = CLEAN_SQL
CLEANING_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) - count(*) FILTER (WHERE Age <> 0 AND AnnualIncome <> 0 AND PurchaseAmount <> 0) AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE Age <> 0 AND AnnualIncome <> 0 AND PurchaseAmount <> 0) AS BIGINT) AS rows_kept
FROM customer_purchases
"""
CLEANING_REJECTS_SQL = """
SELECT *, list_filter([CASE WHEN Age IS NULL OR Age = 0 THEN 'Age' END,
                       CASE WHEN AnnualIncome IS NULL OR AnnualIncome = 0 THEN 'AnnualIncome' END,
                       CASE WHEN PurchaseAmount IS NULL OR PurchaseAmount = 0 THEN 'PurchaseAmount' END],
                      lambda x: x IS NOT NULL) AS bad_columns
FROM customer_purchases
WHERE NOT (coalesce(Age <> 0, false) AND coalesce(AnnualIncome <> 0, false) AND coalesce(PurchaseAmount <> 0, false))
"""
YOUNG_HIGH_SCORERS_SQL = with_clean("SELECT Age, SpendingScore FROM clean WHERE Age < 50 AND SpendingScore > 100")
TOP_SCORE_FALLBACK_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY SpendingScore DESC NULLS LAST, CustomerID, Age NULLS LAST) AS INT) AS rank,
       CustomerID, Age, SpendingScore
FROM clean ORDER BY SpendingScore DESC NULLS LAST, CustomerID, Age NULLS LAST LIMIT 5
""")
SEGMENT_WITH_FALLBACK_SQL = with_clean("""
, seg AS (SELECT Age, SpendingScore FROM clean WHERE Age < 50 AND SpendingScore > 100)
SELECT 'segment' AS branch, Age, SpendingScore FROM seg
UNION ALL
SELECT * FROM (SELECT 'top_k' AS branch, Age, SpendingScore FROM clean
               WHERE NOT EXISTS (SELECT 1 FROM seg)
               ORDER BY SpendingScore DESC NULLS LAST, CustomerID, Age NULLS LAST LIMIT 5)
""")


def _drift_sql() -> str:
    parts = []
    for stage, table in (("raw", "customer_purchases"), ("clean", "clean")):
        for c in S.NUMERIC_ATTRIBUTES:
            x = f"CAST({c} AS DOUBLE)"
            parts.append(
                f"SELECT '{c}' AS column_name, '{stage}' AS stage, CAST(count(*) AS BIGINT) AS value_count, "
                f"CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS zero_count, avg(v) AS mean, "
                f"CAST(quantile_disc(v, 0.5) AS DOUBLE) AS median "
                f"FROM (SELECT {x} AS v FROM {table} WHERE {c} IS NOT NULL AND (isfinite({x}) OR isinf({x})))"
            )
    return with_clean("\nUNION ALL\n".join(parts))


CLEANING_DRIFT_SUMMARY_SQL = _drift_sql()
