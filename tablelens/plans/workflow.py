"""The whole purchase analysis as one job, in order: load, profile, impute,
clean, statistics, segment, the three models and their evaluations.

The clean table is computed once and its lineage cut with a reliable
checkpoint, so every later step (and every label) sees the same rows and the
sketch medians are evaluated only once. The report is a long-form table of
(step, item, value) rows; scored test rows and residuals are written beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens import schema as S
from tablelens.operators import cleaning, profiling, query, stats
from tablelens.operators import quantiles as Q
from tablelens.plans.cleaning_jobs import top_score_order
from tablelens.plans.common import imputed_table, raw_purchases
from tablelens.plans.evaluation_jobs import evaluation_rows
from tablelens.session import evenly_dealt, materialize


def purchase_analysis(spark: SparkSession, folder: str, *, exact: bool = False) -> DataFrame:
    """Run the analysis end to end and return its report.

    ``exact`` selects exact imputation medians; the default uses the 1% sketch
    the analysis was written with.
    """
    report: list[tuple[str, str, str]] = []

    def add(step: str, item: str, value) -> None:
        report.append((step, item, None if value is None else str(value)))

    raw = raw_purchases(spark, folder)
    profile = profiling.quality_profile(raw, S.ZERO_CENSUS_COLUMNS).collect()
    add("profile", "row_count", profile[0].row_count if profile else 0)
    for r in profile:
        add("profile", f"{r.column_name}.null_count", r.null_count)
        if r.zero_count is not None:
            add("profile", f"{r.column_name}.zero_count", r.zero_count)

    for r in profiling.describe(raw).collect():
        for k, v in r.asDict().items():
            if k != "column_name":
                add("describe", f"{r.column_name}.{k}", v)

    imputed, medians = imputed_table(raw, exact=exact)
    for c, m in medians.items():
        add("impute", f"{c}.median", m)
    clean = materialize(evenly_dealt(cleaning.drop_invalid(imputed, S.CRITICAL_COLUMNS)))
    audit = cleaning.cleaning_audit(raw, S.CRITICAL_COLUMNS).first()
    for k in ("rows_before", "rows_removed", "rows_kept"):
        add("clean", k, audit[k])

    if "BloodPressure" in clean.columns:
        bp = stats.column_stats(clean, "BloodPressure").first()
        for k in ("min_value", "max_value", "mean", "median", "variance", "stddev"):
            add("statistics", f"BloodPressure.{k}", bp[k])
    tp = Q.approx_quantiles(clean, ["TotalPurchases"], [0.25, 0.5, 0.75], 0.01)["TotalPurchases"]
    for name, v in zip(("q1", "q2", "q3"), tp):
        add("statistics", f"TotalPurchases.{name}", v)
    add("statistics", "amount_score_r", stats.pearson(clean, "PurchaseAmount", "SpendingScore").first()["r"])
    rng = stats.value_range(clean, ["Age", "SpendingScore"]).first()
    for k, v in rng.asDict().items():
        add("statistics", k, v)

    seg = query.segment_or_top_k(clean, "Age < 50 AND SpendingScore > 100", ["Age", "SpendingScore"], top_score_order())
    first = seg.limit(1).collect()
    add("segment", "branch", first[0]["branch"] if first else "segment")
    add("segment", "rows", seg.count())

    # The three models, each fitted once, with all their evaluations.
    for model, measure, item, value in evaluation_rows(spark, clean):
        add(model, item if measure == "metric" else f"{measure}.{item}", value)

    return spark.createDataFrame(report, "step string, item string, value string")
