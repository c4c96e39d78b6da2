"""Labels, features and the three baseline models of the analysis, with their
evaluations.

Every model job starts from the clean table, derives its label from cut-offs
computed once, fits the category codes once on the labelled table (before the
split), splits on a hash of CustomerID so the split does not depend on the
partitioning, fits on the training rows and scores only the test rows.
"""

from __future__ import annotations


from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators import evaluation as E
from tablelens.operators import features as FT
from tablelens.operators import models as M
from tablelens.operators import quantiles as Q
from tablelens.plans.common import clean_purchases, raw_purchases, with_clean
from tablelens.plans.stats_jobs import spender_thresholds
from tablelens.session import deliver, evenly_dealt

TREE_EXCLUDE = ["CustomerID", S.OUTCOME, "SpendingScore"]
LOGISTIC_EXCLUDE = ["CustomerID", S.HIGH_SPENDER]
RIDGE_FEATURES = ["AnnualIncome"]
INCOME_RULE = 50000


# ---------------------------------------------------------------- labels
def outcome_labelled(clean: DataFrame) -> DataFrame:
    """Clean rows with Outcome = 1.0 when SpendingScore is strictly above its
    exact median (rank ceil(n/2)), else 0.0."""
    median = Q.exact_quantiles(clean, ["SpendingScore"], [0.5])["SpendingScore"][0]
    return FT.label_above(clean, "SpendingScore", median, S.OUTCOME)


def high_spender_labelled(clean: DataFrame, *, exact: bool = True) -> DataFrame:
    """Clean rows with HighSpender = 1 when SpendingScore and PurchaseAmount are
    both at or above their 70th percentiles, else 0."""
    t = spender_thresholds(clean, exact=exact)
    return FT.label_all_at_or_above(clean, {"SpendingScore": t["score_p70"], "PurchaseAmount": t["amount_p70"]},
                                    S.HIGH_SPENDER)


def median_outcome_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its Outcome label."""
    return outcome_labelled(clean_purchases(spark, folder))


def joint_high_spender_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its HighSpender label (exact cut-offs)."""
    return high_spender_labelled(clean_purchases(spark, folder))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each value of both labels."""
    clean = clean_purchases(spark, folder)
    labelled = high_spender_labelled(outcome_labelled(clean))
    stacked = labelled.select(F.inline(F.array(
        F.struct(F.lit(S.OUTCOME).alias("label_name"), F.col(S.OUTCOME).cast("int").alias("label_value")),
        F.struct(F.lit(S.HIGH_SPENDER).alias("label_name"), F.col(S.HIGH_SPENDER).cast("int").alias("label_value")),
    )))
    return stacked.groupBy("label_name", "label_value").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


# ---------------------------------------------------------------- features
def model_features(columns: list[str]) -> dict[str, list[str]]:
    """Ordered feature lists of the three models, from the table's columns."""
    return {
        "tree": FT.select_features([c for c in columns if c != S.OUTCOME], S.CATEGORICAL_COLUMNS, TREE_EXCLUDE),
        "logistic": FT.select_features([c for c in columns if c != S.HIGH_SPENDER], S.CATEGORICAL_COLUMNS,
                                       LOGISTIC_EXCLUDE),
        "ridge": list(RIDGE_FEATURES),
    }


def feature_column_order(spark: SparkSession, folder: str) -> DataFrame:
    """(model, position, feature) for each model's feature list."""
    cols = raw_purchases(spark, folder).columns  # cleaning keeps the columns
    rows = [(m, i + 1, f) for m, fs in model_features(cols).items() for i, f in enumerate(fs)]
    return spark.createDataFrame(rows, "model string, position int, feature string")


def category_index_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered codes of Gender and PurchaseCategory in the clean table."""
    return FT.category_codes(clean_purchases(spark, folder), S.CATEGORICAL_COLUMNS)


def _codes_as_ordinal(df: DataFrame, cols: list[str]) -> DataFrame:
    """Hand category codes to the tree as ordered numbers (their nominal metadata
    dropped), however many values a column has."""
    return df.withColumns({c: F.col(c) + F.lit(0.0) for c in cols})


def assembled_tree_rows(clean: DataFrame, handle_invalid: str = "skip") -> tuple[DataFrame, list[str]]:
    """Outcome-labelled rows with their tree feature vector; rows with a NULL
    or NaN feature or a NULL category are skipped."""
    labelled = outcome_labelled(clean)
    feats = model_features(labelled.columns)["tree"]
    indexed = _codes_as_ordinal(FT.encode_categories(labelled, S.CATEGORICAL_COLUMNS, handle_invalid),
                                [c + "_indexed" for c in S.CATEGORICAL_COLUMNS])
    return FT.assemble(indexed, feats, handle_invalid=handle_invalid), feats


def assembled_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """CustomerID, Outcome and the tree feature vector (ARRAY<DOUBLE>) per row."""
    rows, _ = assembled_tree_rows(clean_purchases(spark, folder))
    return rows.select("CustomerID", S.OUTCOME, FT.feature_array().alias("features"))


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test side of each customer, with its clean row count."""
    per_key = clean_purchases(spark, folder).groupBy("CustomerID").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return FT.keyed_split(per_key, "CustomerID", S.SPLIT_SEED).select("CustomerID", "split", "row_count")


def random_split_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the random 70/30 split of the clean rows (seed 42)."""
    return FT.random_split_counts(clean_purchases(spark, folder), (0.7, 0.3), S.SPLIT_SEED)


# ---------------------------------------------------------------- tree
def tree_run(spark: SparkSession, folder: str, max_depth: int = 5, max_bins: int = 32, clean: DataFrame | None = None) -> dict:
    """Fit the spending tree and score its test rows. Returns the model, the
    feature names, the scored test rows (persisted) and the row counts."""
    # The clean table feeds the label median, the category fit and the
    # assembly; it is kept once instead of being rebuilt for each pass.
    clean = evenly_dealt(clean_purchases(spark, folder)).persist() if clean is None else clean
    rows, feats = assembled_tree_rows(clean)
    rows = FT.keyed_split(rows, "CustomerID", S.SPLIT_SEED).select("CustomerID", S.OUTCOME, "features", "split").persist()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = M.decision_tree(train, S.OUTCOME, max_depth=max_depth, max_bins=max_bins, seed=S.SPLIT_SEED)
    scored = M.score_tree(model, test).persist()
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"model": model, "features": feats, "scored": scored, "rows": rows, "clean": clean,
            "train_rows": counts.get("train", 0), "test_rows": counts.get("test", 0)}


def release(run: dict) -> None:
    """Drop the cached tables of a model run once its results are collected."""
    for key in ("scored", "rows", "clean"):
        if key in run:
            run[key].unpersist()


def _computed(few: DataFrame) -> DataFrame:
    """A result of a few rows, computed while its run's tables are kept; later it would build them again."""
    return few.sparkSession.createDataFrame(few.collect(), few.schema)


def _metrics(spark: SparkSession, values: list[tuple[str, float | None]]) -> DataFrame:
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in values], "metric string, value double")


def _tree_aucs(scored: DataFrame) -> DataFrame:
    both = scored.select(S.OUTCOME, F.inline(F.array(
        F.struct(F.lit("raw").alias("ranking"), F.col("raw_score").alias("score")),
        F.struct(F.lit("probability").alias("ranking"), F.col("probability").alias("score")),
    )))
    return E.roc_auc(both, S.OUTCOME, "score", group="ranking")


def tree_metrics(run: dict) -> list[tuple[str, float | None]]:
    acc = E.accuracy(run["scored"], S.OUTCOME).first()["accuracy"]
    aucs = {r["ranking"]: r["auc"] for r in _tree_aucs(run["scored"]).collect()}
    return [
        ("train_rows", run["train_rows"]), ("test_rows", run["test_rows"]), ("depth", run["model"].depth),
        ("accuracy", acc), ("auc_raw", aucs.get("raw")), ("auc_probability", aucs.get("probability")),
    ]


def ranked_importances(spark: SparkSession, run: dict) -> DataFrame:
    """Importance of each tree feature, ranked (ties by feature position)."""
    imp = M.feature_importances(run["model"], run["features"])
    order = sorted(range(len(imp)), key=lambda i: (-imp[i][1], i))
    return spark.createDataFrame([(imp[i][0], imp[i][1], r + 1) for r, i in enumerate(order)], "feature string, importance double, rank int")


def spender_tree_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tree metrics: train_rows, test_rows, depth, accuracy, auc_raw, auc_probability. The
    same tree's ``importances`` and ``confusion_counts`` are written to ``output`` (a new
    folder by default)."""
    run = tree_run(spark, folder)
    metrics = tree_metrics(run)
    deliver(spark, "spender-tree", {"importances": ranked_importances(spark, run), "confusion_counts": E.confusion_counts(run["scored"], S.OUTCOME)}, output)
    release(run)
    return _metrics(spark, metrics)


def tree_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each tree feature, ranked (ties by feature position)."""
    run = tree_run(spark, folder)
    release(run)
    return ranked_importances(spark, run)


def tree_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(Outcome, prediction) pairs of the tree's test rows with counts."""
    run = tree_run(spark, folder)
    counts = _computed(E.confusion_counts(run["scored"], S.OUTCOME))
    release(run)
    return counts


def tree_auc_two_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Tree AUC ranked by leaf class-1 count ('raw') and by probability."""
    run = tree_run(spark, folder)
    aucs = _computed(_tree_aucs(run["scored"]))
    release(run)
    return aucs


def tree_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """CustomerID, Outcome, prediction, probability and raw_score of each test row."""
    return tree_run(spark, folder)["scored"].select("CustomerID", S.OUTCOME, "prediction", "probability", "raw_score")


# ---------------------------------------------------------------- logistic
def logistic_rows(clean: DataFrame, handle_invalid: str = "skip") -> tuple[DataFrame, list[str]]:
    """HighSpender-labelled rows with the logistic feature vector and split."""
    labelled = high_spender_labelled(clean)
    feats = model_features(labelled.columns)["logistic"]
    rows = FT.assemble(FT.encode_categories(labelled, S.CATEGORICAL_COLUMNS, handle_invalid), feats,
                       handle_invalid=handle_invalid)
    return FT.keyed_split(rows, "CustomerID", S.SPLIT_SEED), feats


def logistic_run(
    spark: SparkSession, folder: str, reg: float = 0.3, elastic_net: float = 0.8, max_iter: int = 10, clean: DataFrame | None = None
) -> dict:
    """Fit the high-spender model and score its test rows; see ``tree_run``."""
    clean = evenly_dealt(clean_purchases(spark, folder)).persist() if clean is None else clean
    rows, feats = logistic_rows(clean)
    rows = rows.select("CustomerID", S.HIGH_SPENDER, "features", "split").persist()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = M.logistic_regression(train, S.HIGH_SPENDER, max_iter=max_iter, reg=reg, elastic_net=elastic_net)
    scored = M.score_logistic(model, test).persist()
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"model": model, "features": feats, "scored": scored, "rows": rows, "train": train, "clean": clean,
            "train_rows": counts.get("train", 0), "test_rows": counts.get("test", 0)}


def _logistic_summary(run: dict) -> dict:
    scored = run["scored"]
    coefs = M.logistic_coefficients(run["model"], run["features"])
    cm = {(int(r[0]), int(r[1])): r[2] for r in E.confusion_counts(scored, S.HIGH_SPENDER).collect()}
    acc = E.accuracy(scored, S.HIGH_SPENDER).first()["accuracy"]
    auc = E.roc_auc(scored, S.HIGH_SPENDER, "margin").first()["auc"]
    return {"coefs": coefs, "cm": cm, "accuracy": acc, "auc": auc,
            "nonzero": sum(1 for _, c in coefs if c != 0.0)}


def logistic_metrics(run: dict, summary: dict) -> list[tuple[str, float | None]]:
    return [
        ("train_rows", run["train_rows"]), ("test_rows", run["test_rows"]),
        ("nonzero_coefficients", summary["nonzero"]), ("accuracy", summary["accuracy"]), ("auc", summary["auc"]),
    ]


def high_spender_logistic_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Logistic metrics: train_rows, test_rows, nonzero_coefficients, accuracy, auc. The same
    model's ``odds_ratios`` and ``confusion_grid`` are written to ``output`` (a new folder by
    default)."""
    run = logistic_run(spark, folder)
    metrics = logistic_metrics(run, _logistic_summary(run))
    grid = E.confusion_matrix(run["scored"], S.HIGH_SPENDER, "prediction", cast="int")
    deliver(spark, "high-spender-model", {"odds_ratios": M.odds_ratios(run["model"], run["features"]), "confusion_grid": grid}, output)
    release(run)
    return _metrics(spark, metrics)


def logistic_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient and odds ratio of each logistic feature, ranked."""
    run = logistic_run(spark, folder)
    release(run)
    return M.odds_ratios(run["model"], run["features"])


def logistic_confusion_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled confusion grid of the logistic model's test rows."""
    run = logistic_run(spark, folder)
    grid = _computed(E.confusion_matrix(run["scored"], S.HIGH_SPENDER, "prediction", cast="int"))
    release(run)
    return grid


def logistic_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """CustomerID, HighSpender, margin, probability and prediction per test row."""
    return logistic_run(spark, folder)["scored"].select("CustomerID", S.HIGH_SPENDER, "margin", "probability", "prediction")


def logistic_default_penalty_check(spark: SparkSession, folder: str, reg: float = 0.3, elastic_net: float = 0.8) -> DataFrame:
    """Per feature: screen = |cov(x, y)| / sd(x) on the training rows, whether
    the L1 penalty forces it to zero (screen <= reg * elastic_net), and the
    fitted coefficient; plus the intercept."""
    run = logistic_run(spark, folder, reg=reg, elastic_net=elastic_net)
    train, feats = run["train"], run["features"]
    arr = vector_to_array("features")
    y = F.col(S.HIGH_SPENDER).cast("double")
    vec = train.select(arr.alias("x"), y.alias("y"))
    aggs = []
    for i in range(len(feats)):
        aggs += [F.covar_pop(F.col("x")[i], "y").alias(f"c{i}"), F.stddev_samp(F.col("x")[i]).alias(f"s{i}")]
    st = vec.agg(*aggs).first()
    bound = reg * elastic_net
    coefs = dict(M.logistic_coefficients(run["model"], feats))
    rows = []
    for i, f in enumerate(feats):
        s = st[f"s{i}"]
        screen = abs(st[f"c{i}"]) / s if s else None
        rows.append((f, screen, None if screen is None else screen <= bound, coefs[f]))
    rows.append(("(intercept)", None, None, float(run["model"].intercept)))
    release(run)
    return spark.createDataFrame(rows, "feature string, screen double, zero_forced boolean, coefficient double")


def logistic_low_penalty(spark: SparkSession, folder: str, reg: float = 0.01) -> DataFrame:
    """The logistic model refitted with a small penalty: nonzero_coefficients,
    accuracy, auc and the four confusion counts."""
    run = logistic_run(spark, folder, reg=reg)
    s = _logistic_summary(run)
    release(run)
    cm = s["cm"]
    return _metrics(spark, [
        ("nonzero_coefficients", s["nonzero"]), ("accuracy", s["accuracy"]), ("auc", s["auc"]),
        ("tn", cm.get((0, 0), 0)), ("fp", cm.get((0, 1), 0)), ("fn", cm.get((1, 0), 0)), ("tp", cm.get((1, 1), 0)),
    ])


# ---------------------------------------------------------------- ridge
def ridge_rows(clean: DataFrame) -> DataFrame:
    ok = F.col("AnnualIncome").isNotNull() & F.col("PurchaseAmount").isNotNull() & ~F.isnan("PurchaseAmount")
    return FT.keyed_split(clean.where(ok), "CustomerID", S.SPLIT_SEED)


def ridge_run(spark: SparkSession, folder: str, reg: float = 0.3, clean: DataFrame | None = None) -> dict:
    """Fit the ridge model and score its test rows."""
    rows = ridge_rows(clean_purchases(spark, folder) if clean is None else clean)
    rows = rows.select("CustomerID", "AnnualIncome", "PurchaseAmount", "split").persist()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    slope, intercept = M.ridge_one_feature(train, "AnnualIncome", "PurchaseAmount", reg)
    pred = F.lit(intercept) + F.lit(slope) * F.col("AnnualIncome") if slope is not None else F.lit(None).cast("double")
    scored = test.withColumn("prediction", pred.cast("double"))
    return {"slope": slope, "intercept": intercept, "scored": scored, "train": train, "rows": rows}


def ridge_metrics(run: dict) -> list[tuple[str, float | None]]:
    counts = {r["split"]: r["n"] for r in run["rows"].groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    m = E.regression_metrics(run["scored"], "PurchaseAmount").first()
    return [
        ("train_rows", counts.get("train", 0)), ("test_rows", counts.get("test", 0)),
        ("slope", run["slope"]), ("intercept", run["intercept"]), ("rmse", m["rmse"]), ("r2", m["r2"]),
    ]


def residual_rows(run: dict) -> DataFrame:
    """Prediction and residual of each ridge test row."""
    return E.residuals(run["scored"], "PurchaseAmount").select("CustomerID", "AnnualIncome", "PurchaseAmount", "prediction", "residual")


def amount_ridge_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ridge metrics: train_rows, test_rows, slope, intercept, rmse, r2. The same model's
    ``residuals`` are written to ``output`` (a new folder by default)."""
    run = ridge_run(spark, folder)
    metrics = ridge_metrics(run)
    deliver(spark, "amount-ridge", {"residuals": residual_rows(run)}, output)
    release(run)
    return _metrics(spark, metrics)


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and AnnualIncome slope of the ridge model."""
    run = ridge_run(spark, folder)
    return spark.createDataFrame([("intercept", run["intercept"]), ("AnnualIncome", run["slope"])], "term string, value double")


def ridge_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """test_rows, rmse and r2 of the ridge model."""
    return E.regression_metrics(ridge_run(spark, folder)["scored"], "PurchaseAmount")


def ridge_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction and residual of each ridge test row."""
    return residual_rows(ridge_run(spark, folder))


# ---------------------------------------------------------------- fixed income rule
def _income_rule_scored(clean: DataFrame) -> DataFrame:
    return outcome_labelled(clean).withColumn(
        "prediction", F.when(F.col("AnnualIncome") > INCOME_RULE, 1.0).otherwise(0.0)
    )


def rule_score_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of AnnualIncome as a score for the HighSpender label."""
    labelled = high_spender_labelled(clean_purchases(spark, folder))
    return E.roc_auc(labelled, S.HIGH_SPENDER, "AnnualIncome")


def rule_prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of 'income above 50000 predicts Outcome 1'."""
    return E.accuracy(_income_rule_scored(clean_purchases(spark, folder)), S.OUTCOME)


def rule_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(Outcome, prediction) pairs of the income rule with counts."""
    return E.confusion_counts(_income_rule_scored(clean_purchases(spark, folder)), S.OUTCOME)


def rule_confusion_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled confusion grid of the income rule."""
    return E.confusion_matrix(_income_rule_scored(clean_purchases(spark, folder)), S.OUTCOME)


# Reference SQL (DuckDB dialect) of the jobs above, used to test them.
_MEDIAN_SCORE = "(SELECT quantile_disc(SpendingScore, 0.5) FROM clean)"
_OUTCOME = f", outcome AS (SELECT *, CASE WHEN SpendingScore > {_MEDIAN_SCORE} THEN 1.0 ELSE 0.0 END AS Outcome FROM clean)"
_HIGH = """, cut AS (
  SELECT quantile_disc(SpendingScore, 0.7) FILTER (WHERE NOT isnan(SpendingScore)) AS s,
         quantile_disc(PurchaseAmount, 0.7) FILTER (WHERE NOT isnan(PurchaseAmount)) AS a FROM clean),
high AS (SELECT clean.*, CAST(CASE WHEN SpendingScore >= cut.s AND PurchaseAmount >= cut.a THEN 1 ELSE 0 END AS INT)
         AS HighSpender FROM clean, cut)"""
MEDIAN_OUTCOME_LABEL_SQL = with_clean(_OUTCOME + "\nSELECT * FROM outcome")
JOINT_HIGH_SPENDER_LABEL_SQL = with_clean(_HIGH + "\nSELECT * FROM high")
LABEL_BALANCE_SQL = with_clean(_OUTCOME + _HIGH + """
SELECT 'Outcome' AS label_name, CAST(Outcome AS INT) AS label_value, CAST(count(*) AS BIGINT) AS row_count
FROM outcome GROUP BY ALL
UNION ALL
SELECT 'HighSpender', HighSpender, CAST(count(*) AS BIGINT) FROM high GROUP BY ALL
""")
CATEGORY_INDEX_CODES_SQL = with_clean("""
, v AS (SELECT 'Gender' AS column_name, Gender AS value FROM clean WHERE Gender IS NOT NULL
        UNION ALL SELECT 'PurchaseCategory', PurchaseCategory FROM clean WHERE PurchaseCategory IS NOT NULL),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS value_count FROM v GROUP BY ALL)
SELECT column_name, value, value_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value) - 1 AS DOUBLE) AS code
FROM c
""")
KEYED_TRAIN_TEST_SPLIT_SQL = with_clean("""
SELECT CustomerID,
       CASE WHEN substr(md5(concat('42:', CAST(CustomerID AS VARCHAR))), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END AS split,
       CAST(count(*) AS BIGINT) AS row_count
FROM clean GROUP BY CustomerID
""")
RULE_PREDICTION_ACCURACY_SQL = with_clean(_OUTCOME + """
SELECT CAST(count(*) AS BIGINT) AS scored_rows,
       CAST(count(*) FILTER (WHERE Outcome = CASE WHEN AnnualIncome > 50000 THEN 1.0 ELSE 0.0 END) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE Outcome = CASE WHEN AnnualIncome > 50000 THEN 1.0 ELSE 0.0 END) AS DOUBLE)
         / nullif(count(*), 0) AS accuracy
FROM outcome
""")
RULE_CONFUSION_COUNTS_SQL = with_clean(_OUTCOME + """
SELECT CAST(Outcome AS DOUBLE) AS Outcome, CASE WHEN AnnualIncome > 50000 THEN 1.0 ELSE 0.0 END AS prediction,
       CAST(count(*) AS BIGINT) AS row_count
FROM outcome GROUP BY ALL
""")
RULE_SCORE_ROC_AUC_SQL = with_clean(_HIGH + """
, s AS (SELECT AnnualIncome AS score, count(*) FILTER (WHERE HighSpender = 1) AS pos,
               count(*) FILTER (WHERE HighSpender <> 1) AS neg FROM high GROUP BY AnnualIncome),
c AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM s)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c
""")
_RIDGE_ROWS = """
, r AS (SELECT *, CASE WHEN substr(md5(concat('42:', CAST(CustomerID AS VARCHAR))), 1, 8) < 'b3333333'
                       THEN 'train' ELSE 'test' END AS split
        FROM clean WHERE AnnualIncome IS NOT NULL AND PurchaseAmount IS NOT NULL
                   AND (isfinite(PurchaseAmount) OR isinf(PurchaseAmount))),
fit AS (SELECT covar_pop(AnnualIncome, PurchaseAmount) / (var_pop(AnnualIncome) * (1 + 0.3 / stddev_pop(PurchaseAmount)))
               AS slope, avg(PurchaseAmount) AS my, avg(AnnualIncome) AS mx FROM r WHERE split = 'train')
"""
RIDGE_COEFFICIENTS_SQL = with_clean(_RIDGE_ROWS + """
SELECT 'intercept' AS term, my - slope * mx AS value FROM fit
UNION ALL SELECT 'AnnualIncome', slope FROM fit
""")
RIDGE_REGRESSION_METRICS_SQL = with_clean(_RIDGE_ROWS + """
, e AS (SELECT r.PurchaseAmount AS y, r.PurchaseAmount - (fit.my - fit.slope * fit.mx + fit.slope * r.AnnualIncome) AS err
        FROM r, fit WHERE r.split = 'test')
SELECT CAST(count(*) AS BIGINT) AS test_rows, sqrt(avg(err * err)) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg(err * err) / var_pop(y) END AS r2 FROM e
""")
AMOUNT_RIDGE_JOB_SQL = with_clean(_RIDGE_ROWS + """
, e AS (SELECT r.PurchaseAmount AS y, r.PurchaseAmount - (fit.my - fit.slope * fit.mx + fit.slope * r.AnnualIncome) AS err
        FROM r, fit WHERE r.split = 'test'),
m AS (SELECT sqrt(avg(err * err)) AS rmse, CASE WHEN var_pop(y) > 0 THEN 1 - avg(err * err) / var_pop(y) END AS r2 FROM e)
SELECT 'train_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM r WHERE split = 'train'
UNION ALL SELECT 'test_rows', CAST(count(*) AS DOUBLE) FROM r WHERE split = 'test'
UNION ALL SELECT 'slope', slope FROM fit
UNION ALL SELECT 'intercept', my - slope * mx FROM fit
UNION ALL SELECT 'rmse', rmse FROM m
UNION ALL SELECT 'r2', r2 FROM m
""")
RULE_CONFUSION_GRID_SQL = with_clean(_OUTCOME + """
, s AS (SELECT CAST(Outcome AS DOUBLE) AS actual, CASE WHEN AnnualIncome > 50000 THEN 1.0 ELSE 0.0 END AS predicted
        FROM outcome),
k AS (SELECT actual AS c FROM s UNION SELECT predicted FROM s)
SELECT a.c AS actual, p.c AS predicted, CAST(count(s.actual) AS BIGINT) AS row_count
FROM k AS a CROSS JOIN k AS p LEFT JOIN s ON s.actual = a.c AND s.predicted = p.c
GROUP BY a.c, p.c
""")
