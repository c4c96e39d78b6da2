"""Descriptive statistics of the clean purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import quantiles as Q
from tablelens.operators import stats
from tablelens.plans.common import clean_purchases, one_row, with_clean


def blood_pressure_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, mean, exact median, sample variance and stddev of BloodPressure.

    No rows when the table has no BloodPressure column (the column is optional).
    """
    clean = clean_purchases(spark, folder)
    ddl = "min_value int, max_value int, mean double, median int, variance double, stddev double"
    if "BloodPressure" not in clean.columns:
        return spark.createDataFrame([], ddl)
    median = Q.exact_quantiles(clean, ["BloodPressure"], [0.5])["BloodPressure"][0]
    return stats.column_stats(clean, "BloodPressure", median=F.lit(median)).select(
        F.col("min_value").cast("int"), F.col("max_value").cast("int"), "mean",
        F.col("median").cast("int"), "variance", "stddev",
    )


def purchase_quartiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """TotalPurchases quartiles at ranks ceil(p n), observed values."""
    q = Q.exact_quantiles(clean_purchases(spark, folder), ["TotalPurchases"], [0.25, 0.5, 0.75])["TotalPurchases"]
    return one_row(spark, {"q1": q[0], "q2": q[1], "q3": q[2]}, "q1 double, q2 double, q3 double")


def purchase_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """TotalPurchases quartiles from a sketch with 1% rank error."""
    q = Q.approx_quantiles(clean_purchases(spark, folder), ["TotalPurchases"], [0.25, 0.5, 0.75], 0.01)["TotalPurchases"]
    return one_row(spark, {"q1": q[0], "q2": q[1], "q3": q[2]}, "q1 double, q2 double, q3 double")


def spender_thresholds(clean: DataFrame, *, exact: bool = True) -> dict[str, float | None]:
    """70th percentiles of SpendingScore and PurchaseAmount: the high-spender
    cut-offs. Computed once per run and reused for every label."""
    cols = ["SpendingScore", "PurchaseAmount"]
    q = Q.exact_quantiles(clean, cols, [0.7]) if exact else Q.approx_quantiles(clean, cols, [0.7], 0.0001)
    return {"score_p70": q["SpendingScore"][0], "amount_p70": q["PurchaseAmount"][0]}


def spender_thresholds_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 70th percentiles (rank ceil(0.7 n)) of SpendingScore and PurchaseAmount."""
    t = spender_thresholds(clean_purchases(spark, folder), exact=True)
    return one_row(spark, t, "score_p70 double, amount_p70 double")


def spender_thresholds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same cut-offs from the finer sketch (0.01% rank error)."""
    t = spender_thresholds(clean_purchases(spark, folder), exact=False)
    return one_row(spark, t, "score_p70 double, amount_p70 double")


def age_score_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max Age and SpendingScore of the clean table."""
    r = stats.value_range(clean_purchases(spark, folder), ["Age", "SpendingScore"])
    return r.select(
        F.col("min_Age").alias("min_age"), F.col("max_Age").alias("max_age"),
        F.col("min_SpendingScore").alias("min_score"), F.col("max_SpendingScore").alias("max_score"),
    )


def amount_score_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of PurchaseAmount and SpendingScore, pairwise complete."""
    return stats.pearson(clean_purchases(spark, folder), "PurchaseAmount", "SpendingScore")


def clean_summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics step in one row: BloodPressure summary (sketch median,
    0.01% rank error), TotalPurchases quartiles (1% sketch) and the
    amount-score correlation, all from one persisted clean table."""
    clean = clean_purchases(spark, folder).persist()
    try:
        has_bp = "BloodPressure" in clean.columns
        bp = F.col("BloodPressure").cast("double") if has_bp else F.lit(None).cast("double")
        tp = F.col("TotalPurchases").cast("double")
        tp = F.when(~F.isnan(tp), tp)
        _, r = stats.pearson_expr("PurchaseAmount", "SpendingScore")
        row = clean.agg(
            F.min(bp).alias("bp_min"), F.max(bp).alias("bp_max"), F.avg(bp).alias("bp_mean"),
            F.percentile_approx(bp, 0.5, 10000 * Q.SKETCH_MARGIN).cast("double").alias("bp_median"),
            F.var_samp(bp).alias("bp_variance"), F.stddev_samp(bp).alias("bp_stddev"),
            F.percentile_approx(tp, [0.25, 0.5, 0.75], 100 * Q.SKETCH_MARGIN).alias("q"),
            r.alias("amount_score_r"),
        ).first()
    finally:
        clean.unpersist()
    q = row["q"] or [None, None, None]
    values = {
        "bp_min": row["bp_min"], "bp_max": row["bp_max"], "bp_mean": row["bp_mean"], "bp_median": row["bp_median"],
        "bp_variance": row["bp_variance"], "bp_stddev": row["bp_stddev"],
        "purchases_q1": q[0], "purchases_q2": q[1], "purchases_q3": q[2], "amount_score_r": row["amount_score_r"],
    }
    return one_row(spark, values, ", ".join(f"{k} double" for k in values))


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.
def _rank_value(col: str, num: int, den: int) -> str:
    """Aggregate: value at rank ceil(num/den * n) of the non-NULL, non-NaN values of ``col``."""
    return f"CAST(quantile_disc({col}, {num / den}) FILTER (WHERE NOT isnan(CAST({col} AS DOUBLE))) AS DOUBLE)"


PURCHASE_QUARTILES_EXACT_SQL = with_clean(
    f"SELECT {_rank_value('TotalPurchases', 1, 4)} AS q1, {_rank_value('TotalPurchases', 1, 2)} AS q2, "
    f"{_rank_value('TotalPurchases', 3, 4)} AS q3 FROM clean"
)
SPENDER_THRESHOLDS_EXACT_SQL = with_clean(
    f"SELECT {_rank_value('SpendingScore', 7, 10)} AS score_p70, {_rank_value('PurchaseAmount', 7, 10)} AS amount_p70 "
    f"FROM clean"
)
AGE_SCORE_RANGES_SQL = with_clean(
    "SELECT min(Age) AS min_age, max(Age) AS max_age, min(SpendingScore) AS min_score, max(SpendingScore) AS max_score "
    "FROM clean"
)
BLOOD_PRESSURE_STATS_SQL = with_clean(
    f"SELECT min(BloodPressure) AS min_value, max(BloodPressure) AS max_value, avg(BloodPressure) AS mean, "
    f"CAST({_rank_value('BloodPressure', 1, 2)} AS INT) AS median, var_samp(BloodPressure) AS variance, "
    f"stddev_samp(BloodPressure) AS stddev FROM clean"
)
AMOUNT_SCORE_PEARSON_SQL = with_clean(
    "SELECT CAST(count(*) AS BIGINT) AS n_pairs, "
    "CASE WHEN var_pop(PurchaseAmount) > 0 AND var_pop(SpendingScore) > 0 THEN corr(PurchaseAmount, SpendingScore) END AS r "
    "FROM clean WHERE PurchaseAmount IS NOT NULL AND NOT isnan(PurchaseAmount) "
    "AND SpendingScore IS NOT NULL AND NOT isnan(SpendingScore)"
)
