"""Model jobs on the sf0.01 tables: invariants of the fitted models."""

import math

import pytest
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens import session
from tablelens.operators import features as FT
from tablelens.operators import models as M
from tablelens.plans import model_jobs
from tablelens.plans.common import clean_purchases


def metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_tree_job_invariants(spark, sf001):
    m = metrics(model_jobs.spender_tree_job(spark, sf001))
    assert m["depth"] <= 5
    run = model_jobs.tree_run(spark, sf001)
    scored = run["scored"]
    assert m["train_rows"] + m["test_rows"] == run["rows"].count()
    majority = max(r["count"] for r in scored.groupBy(S.OUTCOME).count().collect()) / m["test_rows"]
    assert m["accuracy"] > majority
    assert m["auc_probability"] >= 0.6
    assert 0 <= m["auc_raw"] <= 1
    imp = [r.importance for r in model_jobs.tree_feature_importances(spark, sf001).collect()]
    assert all(x >= 0 for x in imp) and sum(imp) == pytest.approx(1.0)
    preds = scored.select("prediction", "probability").collect()
    assert all((p.prediction == 1.0) == (p.probability > 0.5) for p in preds)


def test_tree_accepts_many_categories(spark):
    rows = [(i, 20 + i % 50, 1000 * (i % 70), float(i % 9), float(i % 13), 100 + i % 30,
             "M" if i % 2 else "F", f"cat{i % 40}", float(i % 2)) for i in range(600)]
    df = spark.createDataFrame(rows, "CustomerID bigint, Age int, AnnualIncome int, TotalPurchases double, "
                                     "PurchaseAmount double, BloodPressure int, Gender string, "
                                     "PurchaseCategory string, Outcome double")
    idx = FT.index_categories(df, S.CATEGORICAL_COLUMNS, "skip").transform(df)
    feats = ["Age", "AnnualIncome", "TotalPurchases", "PurchaseAmount", "BloodPressure",
             "Gender_indexed", "PurchaseCategory_indexed"]
    prepared = model_jobs._codes_as_ordinal(idx, ["Gender_indexed", "PurchaseCategory_indexed"])
    tree = M.decision_tree(FT.assemble(prepared, feats, "skip"), S.OUTCOME)
    assert tree.depth <= 5


def test_logistic_default_penalty_law(spark, sf001):
    check = {r.feature: r for r in model_jobs.logistic_default_penalty_check(spark, sf001).collect()}
    feats = [f for f in check if f != "(intercept)"]
    if all(check[f].zero_forced for f in feats):
        assert all(check[f].coefficient == 0.0 for f in feats)
        run = model_jobs.logistic_run(spark, sf001)
        q = run["train"].agg(F.avg(S.HIGH_SPENDER)).first()[0]
        assert check["(intercept)"].coefficient == pytest.approx(math.log(q / (1 - q)), abs=1e-4)
    odds = model_jobs.logistic_odds_ratios(spark, sf001).collect()
    assert all(r.odds_ratio == pytest.approx(math.exp(r.coefficient)) for r in odds)
    assert sorted(r.feature for r in odds) == sorted(feats)


def test_logistic_low_penalty_works(spark, sf001):
    m = metrics(model_jobs.logistic_low_penalty(spark, sf001))
    total = m["tn"] + m["fp"] + m["fn"] + m["tp"]
    assert m["accuracy"] == pytest.approx((m["tn"] + m["tp"]) / total)
    assert m["auc"] >= 0.85
    grid = model_jobs.logistic_confusion_grid(spark, sf001).collect()
    assert len(grid) in (1, 4)


def test_logistic_predictions_consistent(spark, sf001):
    for r in model_jobs.logistic_test_predictions(spark, sf001).limit(200).collect():
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.margin)))
        assert r.prediction == (1 if r.probability > 0.5 else 0)


def test_ridge_residuals_match_metrics(spark, sf001):
    res = model_jobs.ridge_residuals(spark, sf001)
    mse = res.agg(F.avg(F.col("residual") * F.col("residual"))).first()[0]
    m = model_jobs.ridge_regression_metrics(spark, sf001).first()
    assert math.sqrt(mse) == pytest.approx(m.rmse)


def test_assembled_codes_are_the_category_codes(spark, sf0001):
    """Each column is coded on all rows, those with a NULL in another column included."""
    from tablelens.plans import model_jobs

    clean = model_jobs.clean_purchases(spark, sf0001)
    rows, features = model_jobs.assembled_tree_rows(clean)
    codes = {(r.column_name, r.value): r.code for r in model_jobs.category_index_codes(spark, sf0001).collect()}
    assert clean.where("Gender IS NULL AND PurchaseCategory IS NOT NULL").count() > 0
    for r in rows.select("Gender", "PurchaseCategory", "Gender_indexed", "PurchaseCategory_indexed").distinct().collect():
        assert (codes["Gender", r[0]], codes["PurchaseCategory", r[1]]) == (r[2], r[3])


@pytest.mark.parametrize("fit", [model_jobs.logistic_run, model_jobs.tree_run])
def test_kept_tables_have_small_partitions(spark, sf0001, monkeypatch, fit):
    whole = clean_purchases(spark, sf0001)
    monkeypatch.setattr(session, "PARTITION_ROWS", 200)
    run = fit(spark, sf0001)
    for kept in (run["clean"], run["rows"]):
        assert max(r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()) <= 220
    assert run["clean"].exceptAll(whole).isEmpty() and run["clean"].count() == whole.count()
    model_jobs.release(run)


@pytest.mark.parametrize("job", [model_jobs.logistic_confusion_grid, model_jobs.tree_confusion_counts])
def test_counts_do_not_read_the_table_again(spark, sf0001, job):
    counts = job(spark, sf0001)
    assert counts.inputFiles() == [] and counts.count() > 0


def test_tree_aucs_are_computed_while_the_tables_are_kept(spark, sf0001):
    aucs = model_jobs.tree_auc_two_rankings(spark, sf0001)
    assert aucs.count() == 2 and not aucs.inputFiles()


def test_rows_of_one_partition_are_dealt_out(spark, monkeypatch):
    """A scan may have many partitions and yet all rows in one of them."""
    monkeypatch.setattr(session, "PARTITION_ROWS", 200)
    rows = spark.range(0, 1000, 1, 1).union(spark.range(0, 0, 1, 9))
    dealt = session.evenly_dealt(rows)
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) <= 220
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))
    even = spark.range(0, 1000, 1, 5)
    assert session.evenly_dealt(even) is even and session.evenly_dealt(even.limit(0)).count() == 0


@pytest.mark.parametrize("job", [
    model_jobs.logistic_test_predictions,
    model_jobs.tree_test_predictions,
    model_jobs.logistic_odds_ratios,
    model_jobs.logistic_low_penalty,
    model_jobs.logistic_default_penalty_check,
])
def test_models_learn_from_small_partitions(spark, sf0001, monkeypatch, job):
    """The file has one row group, so that only one of the scan's many partitions has rows."""
    monkeypatch.setattr(session, "PARTITION_ROWS", 200)
    largest = []
    for name in ("logistic_regression", "decision_tree"):
        def fit(train, *args, _fit=getattr(model_jobs.M, name), **options):
            largest.extend(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect())
            return _fit(train, *args, **options)
        monkeypatch.setattr(model_jobs.M, name, fit)
    cuts = {"spark.sql.files.maxPartitionBytes": "2048", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in cuts}
    try:
        for k, v in cuts.items():
            spark.conf.set(k, v)
        job(spark, sf0001)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        spark.catalog.clearCache()
    assert 0 < max(largest) <= 220
