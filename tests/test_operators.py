"""Operators on small tables built here, including odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators import cleaning, distributions, evaluation, features, profiling, query, stats
from tablelens.operators import quantiles as Q

ROWS = [  # twelve purchase rows with missing values and zeros
    (1, 25, "Female", 30000, 40, "Books", 2, 50.0),
    (2, 49, "Male", 52000, 101, "Toys", 4, 120.5),
    (3, 50, "Female", 61000, 120, "Books", 6, 300.0),
    (4, 33, "Male", 45000, 100, "Games", 0, 80.0),
    (5, 41, "Female", 39000, 0, "Toys", None, 95.25),
    (6, 29, "Male", 28000, None, "Games", 3, 60.0),
    (7, 0, "Female", 70000, 10, "Books", 1, 200.0),
    (8, None, "Male", 48000, 20, "Toys", 5, 150.0),
    (9, 60, "Female", 0, 30, "Books", 7, 110.0),
    (10, 38, "Male", 55000, 0, "Games", 8, None),
    (11, 45, "Female", 58000, 70, "Books", 9, 0.0),
    (12, 22, "Male", 33000, 55, "Books", 40, -15.0),
]
DDL = ("CustomerID bigint, Age int, Gender string, AnnualIncome int, SpendingScore int, "
       "PurchaseCategory string, TotalPurchases int, PurchaseAmount double")


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, DDL)


@pytest.fixture(scope="module")
def clean(raw):
    medians = cleaning.imputation_medians(raw, S.IMPUTED_COLUMNS)
    return cleaning.drop_invalid(cleaning.impute_median(raw, medians), S.CRITICAL_COLUMNS)


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_null_and_zero_counts(raw):
    nulls = as_dict(profiling.null_counts(raw), "column_name", "null_count")
    assert nulls == {"CustomerID": 0, "Age": 1, "Gender": 0, "AnnualIncome": 0, "SpendingScore": 1,
                     "PurchaseCategory": 0, "TotalPurchases": 1, "PurchaseAmount": 1}
    zeros = as_dict(profiling.zero_counts(raw, S.ZERO_CENSUS_COLUMNS), "column_name", "zero_count")
    assert zeros == {"SpendingScore": 2, "TotalPurchases": 1, "PurchaseAmount": 1, "AnnualIncome": 1}


def test_medians_include_zeros(raw):
    m = cleaning.imputation_medians(raw, S.IMPUTED_COLUMNS)
    assert m == {"SpendingScore": 40.0, "TotalPurchases": 5.0}


def test_drop_invalid_keeps_negatives(clean):
    ids = sorted(r.CustomerID for r in clean.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 12]
    assert dict(clean.dtypes)["SpendingScore"] == "double"
    by_id = {r.CustomerID: r for r in clean.collect()}
    assert by_id[5].SpendingScore == 40.0 and by_id[5].TotalPurchases == 5.0
    assert by_id[4].TotalPurchases == 5.0 and by_id[6].SpendingScore == 40.0


def test_audit_and_rejects(raw):
    a = cleaning.cleaning_audit(raw, S.CRITICAL_COLUMNS).first()
    assert (a.rows_before, a.rows_removed, a.rows_kept) == (12, 5, 7)
    rej = {r.CustomerID: r.bad_columns for r in cleaning.invalid_rows(raw, S.CRITICAL_COLUMNS).collect()}
    assert rej == {7: ["Age"], 8: ["Age"], 9: ["AnnualIncome"], 10: ["PurchaseAmount"], 11: ["PurchaseAmount"]}


def test_segment_and_fallback(clean):
    seg = query.segment_or_top_k(clean, "Age < 50 AND SpendingScore > 100", ["Age", "SpendingScore"],
                                 [F.desc_nulls_last("SpendingScore"), F.asc("CustomerID")])
    assert [(r.branch, r.Age) for r in seg.collect()] == [("segment", 49)]
    empty = clean.where("CustomerID != 2")
    top = query.segment_or_top_k(empty, "Age < 50 AND SpendingScore > 100", ["CustomerID"],
                                 [F.desc_nulls_last("SpendingScore"), F.asc("CustomerID")])
    assert [r.CustomerID for r in top.collect()] == [3, 4, 12, 1, 5]
    assert {r.branch for r in top.collect()} == {"top_k"}


def test_labels(clean):
    med = Q.exact_quantiles(clean, ["SpendingScore"], [0.5])["SpendingScore"][0]
    assert med == 55.0
    lab = features.label_above(clean, "SpendingScore", med, "Outcome")
    assert sorted(r.CustomerID for r in lab.where("Outcome = 1.0").collect()) == [2, 3, 4]
    q = Q.exact_quantiles(clean, ["SpendingScore", "PurchaseAmount"], [0.7])
    assert (q["SpendingScore"][0], q["PurchaseAmount"][0]) == (100.0, 95.25)
    hs = features.label_all_at_or_above(clean, {"SpendingScore": 100.0, "PurchaseAmount": 95.25}, "HighSpender")
    assert sorted(r.CustomerID for r in hs.where("HighSpender = 1").collect()) == [2, 3]


def test_box_stats_interpolates(clean):
    rows = {(r.item, r.value): r.value_count for r in distributions.box_stats(clean, "TotalPurchases").collect()}
    assert rows == {("q1", 3.5): None, ("median", 5.0): None, ("q3", 5.5): None, ("whisker_low", 2.0): None,
                    ("whisker_high", 6.0): None, ("outlier", 40.0): 1}


def test_category_codes_ties_by_value(clean):
    codes = {(r.column_name, r.value): r.code for r in features.category_codes(clean, S.CATEGORICAL_COLUMNS).collect()}
    assert codes == {("Gender", "Male"): 0.0, ("Gender", "Female"): 1.0, ("PurchaseCategory", "Books"): 0.0,
                     ("PurchaseCategory", "Games"): 1.0, ("PurchaseCategory", "Toys"): 2.0}


def test_pearson_drops_nulls_pairwise(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 7.0), (4.0, 3.0)], "x double, y double")
    r = stats.pearson(df, "x", "y").first()
    assert r.n_pairs == 3 and r.r == pytest.approx(0.371154, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert stats.pearson(const, "x", "y").first().r is None


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.8, 0), (0.9, 1)], "s double, y int")
    r = evaluation.roc_auc(df, "y", "s").first()
    assert (r.positives, r.negatives) == (3, 3) and r.auc == pytest.approx(7 / 9)


def test_confusion_grid_zero_filled(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (1.0, 0.0)], "y double, prediction double")
    grid = {(r.actual, r.predicted): r.row_count for r in evaluation.confusion_matrix(df, "y").collect()}
    assert grid == {(0.0, 0.0): 1, (0.0, 1.0): 0, (1.0, 0.0): 2, (1.0, 1.0): 0}


def test_histogram_matches_numpy(spark):
    vals = [0.0, 0.1, 0.2, 0.30000000000000004, 0.5, 0.7, 0.9, 1.0, 1.0, 0.6, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    h = distributions.histogram(df, "v", bins=10)
    got = [r.bin_count for r in h.orderBy("bin").collect()]
    expected, _ = np.histogram([v for v in vals if not math.isnan(v)], bins=10)
    assert got == list(expected)
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = distributions.histogram(const, "v", bins=4).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r.bin_count for r in rows) == 2
    assert distributions.kde(const, "v").count() == 0


def test_kde_matches_direct_sum(spark):
    xs = [1.0, 2.0, 2.0, 3.5, 7.0]
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    rows = distributions.kde(df, "v", grid=5, bins=3).orderBy("point").collect()
    n, s = len(xs), float(np.std(xs, ddof=1))
    h = s * n ** (-0.2)
    for r in rows:
        d = sum(math.exp(-((r.x - x) / h) ** 2 / 2) for x in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(d, rel=1e-9)


def test_exact_quantiles_bucketed_path(spark, monkeypatch):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 5000, 3000), np.full(1500, 42)]).astype(float)  # one hot value
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    probs = [0.1, 0.25, 0.5, 0.7, 0.99]
    small_path = Q.exact_quantiles(df, ["v"], probs)["v"]
    monkeypatch.setattr(Q, "SMALL_HISTOGRAM_ROWS", 50)
    single_partition = Q.exact_quantiles(df, ["v"], probs)["v"]
    monkeypatch.setattr(Q, "SINGLE_PARTITION_DISTINCT_LIMIT", 100)
    monkeypatch.setattr(Q, "DISTINCT_PER_BUCKET", 200)
    got = Q.exact_quantiles(df, ["v"], probs)["v"]
    assert small_path == single_partition == got
    n, interp = Q.interpolated_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert n == len(vals) and interp == list(np.percentile(vals, [25, 50, 75]))
    s = np.sort(vals)
    want = [s[Q.rank_of(p, len(s)) - 1] for p in [0.1, 0.25, 0.5, 0.7, 0.99]]
    assert got == want


def test_auc_bucketed_path_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 400, 800).astype(float)
    labels = (rng.random(800) < 0.3).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "s double, y int")
    small_path = evaluation.roc_auc(df, "y", "s").first().auc
    monkeypatch.setattr(Q, "SMALL_HISTOGRAM_ROWS", 20)
    monkeypatch.setattr(Q, "SINGLE_PARTITION_DISTINCT_LIMIT", 10)
    monkeypatch.setattr(Q, "DISTINCT_PER_BUCKET", 40)
    got = evaluation.roc_auc(df, "y", "s").first().auc
    assert small_path == pytest.approx(got, abs=1e-12)
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(brute, abs=1e-12)


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = rng.integers(0, 1000, 5000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(float("nan"),)], "v double")
    got = Q.approx_quantiles(df, ["v"], [0.25, 0.5, 0.75], 0.01)["v"]
    s = np.sort(vals)
    for p, v in zip([0.25, 0.5, 0.75], got):
        ranks = np.nonzero(s == v)[0] + 1
        assert v in s and min(abs(ranks - math.ceil(p * len(s)))) <= 0.01 * len(s)


def test_keyed_split_is_partition_independent(clean):
    a = features.keyed_split(clean, "CustomerID").select("CustomerID", "split").collect()
    b = features.keyed_split(clean.repartition(5), "CustomerID").select("CustomerID", "split").collect()
    assert sorted(a) == sorted(b)


def test_describe_typed(raw):
    d = {r.column_name: r for r in profiling.describe(raw).collect()}
    assert d["Age"].value_count == 11 and d["Age"].min_number == 0.0 and d["Gender"].min_text == "Female"
    assert d["Gender"].mean is None and d["Age"].min_text is None


def test_no_python_udfs_in_cleaning_plan(clean):
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ridge_closed_form_matches_mllib(spark):
    from tablelens.operators import models

    rng = np.random.default_rng(5)
    x = rng.normal(50000, 15000, 400)
    y = 150 + 0.003 * x + rng.normal(0, 80, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    slope, intercept = models.ridge_one_feature(df, "x", "y", 0.3)
    fitted = models.linear_regression(features.assemble(df, ["x"]), "y", reg=0.3)
    assert slope == pytest.approx(fitted.coefficients[0], rel=1e-6)
    assert intercept == pytest.approx(fitted.intercept, rel=1e-6)


def test_train_test_split_parts(clean):
    train, test = features.train_test_split(clean, key="CustomerID")
    assert train.count() + test.count() == clean.count()
    assert train.join(test, "CustomerID").count() == 0
    r_train, r_test = features.train_test_split(clean)
    assert r_train.count() + r_test.count() == clean.count()


def test_row_count_and_thresholds(clean):
    assert stats.row_count(clean).first().row_count == 7
    t = Q.percentile_thresholds(clean, ["SpendingScore", "PurchaseAmount"]).first()
    assert (t.SpendingScore, t.PurchaseAmount) == (100.0, 95.25)


def test_ranked_by_ranges_matches_window(spark, monkeypatch):
    from tablelens.operators import ranking

    rng = np.random.default_rng(2)
    rows = [(k, f"v{i}", int(c)) for k in ("a", "b") for i, c in enumerate(rng.integers(0, 50, 700))]
    df = spark.createDataFrame(rows, "k string, v string, c long")
    order = [F.desc("c"), F.asc("v")]
    want = sorted(ranking.ranked(df, "k", order).collect())
    monkeypatch.setattr(ranking, "WINDOW_LIMIT", 100)
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 90)
    got = sorted(ranking.ranked(df, "k", order).select(*df.columns, "rank").collect())
    assert got == want


def test_drift_summary_paths_agree(spark, sf0001, monkeypatch):
    from tablelens.plans import cleaning_jobs

    small = sorted(cleaning_jobs.cleaning_drift_summary(spark, sf0001).collect())
    monkeypatch.setattr(Q, "SMALL_HISTOGRAM_ROWS", 10)
    large = sorted(cleaning_jobs.cleaning_drift_summary(spark, sf0001).collect())
    assert [r[:4] + (r[5],) for r in small] == [r[:4] + (r[5],) for r in large]
    for a, b in zip(small, large):
        assert a.mean == pytest.approx(b.mean, rel=1e-12)


def test_scatter_has_every_complete_point(clean):
    assert distributions.scatter_points(clean, "Age", "PurchaseAmount", "s", "CustomerID").count() == 7


def test_column_stats_absent_column(clean):
    assert stats.column_stats(clean, "BloodPressure").count() == 0
    assert query.head(clean, 2).count() == 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], DDL)
    a = cleaning.cleaning_audit(empty, S.CRITICAL_COLUMNS).first()
    assert (a.rows_before, a.rows_removed, a.rows_kept) == (0, 0, 0)
    assert Q.exact_quantiles(empty, ["SpendingScore"], [0.5]) == {"SpendingScore": [None]}
    assert distributions.histogram(empty, "Age").count() == 0
    assert distributions.kde(empty, "Age").count() == 0
    assert stats.pearson(empty, "Age", "PurchaseAmount").first().r is None
    assert profiling.value_counts(empty, S.CATEGORICAL_COLUMNS).count() == 0
    d = {r.column_name: r for r in profiling.describe(empty).collect()}
    assert d["Age"].value_count == 0 and d["Age"].mean is None and d["Gender"].min_text is None
    r = evaluation.roc_auc(empty.withColumn("y", F.lit(1)), "y", "Age").first()
    assert r.auc is None
    n, q = Q.interpolated_quantiles(empty, "TotalPurchases", [0.5])
    assert n == 0 and q == [None]


def test_all_null_column_stays_null(spark):
    rows = [(i, 30, "F", 1000, None, "Books", i, 5.0) for i in range(1, 5)]
    df = spark.createDataFrame(rows, DDL)
    m = cleaning.imputation_medians(df, S.IMPUTED_COLUMNS)
    assert m["SpendingScore"] is None and m["TotalPurchases"] == 2.0
    out = cleaning.impute_median(df, m).collect()
    assert all(r.SpendingScore is None for r in out) and [r.TotalPurchases for r in out] == [1.0, 2.0, 3.0, 4.0]


def test_encode_categories_large_path_matches_indexer(clean, monkeypatch):
    small = sorted(features.encode_categories(clean, S.CATEGORICAL_COLUMNS, "skip")
                   .select("CustomerID", "Gender_indexed", "PurchaseCategory_indexed").collect())
    monkeypatch.setattr(features, "MAX_DRIVER_LABELS", 1)
    large = sorted(features.encode_categories(clean, S.CATEGORICAL_COLUMNS, "skip")
                   .select("CustomerID", "Gender_indexed", "PurchaseCategory_indexed").collect())
    assert small == large


def test_auc_ranks_missing_scores_lowest_on_every_route(spark, monkeypatch):
    rows = [(i % 3 == 0, None if i % 7 == 0 else float("nan") if i % 11 == 0 else float(i * 37 % 101)) for i in range(360)]
    df = spark.createDataFrame([(int(y), s) for y, s in rows], "y int, s double")
    want = evaluation.roc_auc(df, "y", "s").first()
    monkeypatch.setattr(Q, "SMALL_HISTOGRAM_ROWS", 20)
    for limit in (10, 1_000_000):
        monkeypatch.setattr(Q, "SINGLE_PARTITION_DISTINCT_LIMIT", limit)
        monkeypatch.setattr(Q, "DISTINCT_PER_BUCKET", 40)
        got = evaluation.roc_auc(df, "y", "s").first()
        assert (got.positives, got.negatives) == (want.positives, want.negatives) and got.auc == pytest.approx(want.auc)
