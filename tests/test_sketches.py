"""Sketch-based jobs stay within their rank error; the random split within its
tolerance; CSV files round-trip through the scan."""

import math
import tempfile

import numpy as np
import pytest

from tablelens.plans import cleaning_jobs, common, model_jobs, stats_jobs
from tablelens.sources.tables import csv_scan


def within(values, v, p, eps):
    s = np.sort(np.asarray(values, dtype=float))
    ranks = np.nonzero(s == v)[0] + 1
    return len(ranks) > 0 and min(abs(ranks - math.ceil(p * len(s)))) <= eps * len(s)


def column(df, c):
    return [r[0] for r in df.select(c).collect() if r[0] is not None and not math.isnan(r[0])]


def test_approx_imputation_medians(spark, sf001):
    raw = common.raw_purchases(spark, sf001)
    r = cleaning_jobs.approx_imputation_medians(spark, sf001).first()
    assert within(column(raw, "SpendingScore"), r.spending_median, 0.5, 0.01)
    assert within(column(raw, "TotalPurchases"), r.purchases_median, 0.5, 0.01)


def test_purchase_quartiles_approx(spark, sf001):
    vals = column(common.clean_purchases(spark, sf001), "TotalPurchases")
    r = stats_jobs.purchase_quartiles_approx(spark, sf001).first()
    for p, v in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
        assert within(vals, v, p, 0.01)
    assert r.q1 <= r.q2 <= r.q3


def test_spender_thresholds_approx(spark, sf001):
    clean = common.clean_purchases(spark, sf001)
    r = stats_jobs.spender_thresholds_approx(spark, sf001).first()
    assert within(column(clean, "SpendingScore"), r.score_p70, 0.7, 0.0001)
    assert within(column(clean, "PurchaseAmount"), r.amount_p70, 0.7, 0.0001)


def test_purchase_cleaning_keeps_exact_row_set(spark, sf001):
    sketch = cleaning_jobs.purchase_cleaning(spark, sf001).select("CustomerID", "Age", "AnnualIncome", "PurchaseAmount")
    exact = cleaning_jobs.invalid_row_removal(spark, sf001).select("CustomerID", "Age", "AnnualIncome", "PurchaseAmount")
    assert sketch.count() == exact.count() and sketch.exceptAll(exact).count() == 0


def test_random_split_within_tolerance(spark, sf001):
    shares = {r.split: r.row_count for r in model_jobs.random_split_shares(spark, sf001).collect()}
    n = shares["train"] + shares["test"]
    assert n == common.clean_purchases(spark, sf001).count()
    assert abs(shares["train"] / n - 0.7) <= 3 * math.sqrt(0.21 / n) + 0.001


def test_csv_round_trip(spark, sf0001):
    from tablelens import schema as S

    raw = common.raw_purchases(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (raw.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{folder}/purchases"))
    typed = csv_scan(spark, f"{folder}/purchases", S.PURCHASE_SCHEMA)
    assert typed.count() == raw.count()
    assert typed.exceptAll(raw).count() == 0 and raw.exceptAll(typed).count() == 0
    inferred = csv_scan(spark, f"{folder}/purchases")
    assert inferred.columns == raw.columns and inferred.count() == raw.count()


def test_run_cleaning_writes_table_and_audit(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/clean"
    audit = cleaning_jobs.run_cleaning(spark, sf0001, out).first()
    assert audit == cleaning_jobs.cleaning_audit(spark, sf0001).first()
    written = spark.read.parquet(out)
    assert written.count() == audit.rows_kept
    assert dict(written.dtypes)["SpendingScore"] == "double"
