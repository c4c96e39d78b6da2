"""A spending model that is fitted once, saved with its preparation, and scores new
export rows in later sessions without fitting again."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators import models as M
from tablelens.operators.features import FeaturePipeline
from tablelens.operators.cleaning import drop_invalid
from tablelens.plans.common import imputed_table, raw_purchases
from tablelens.plans.feed_jobs import loaded_feed_rows
from tablelens.plans.model_jobs import model_features, outcome_labelled
from tablelens.session import evenly_dealt, materialize, scratch_path


def train_spender_model(spark: SparkSession, folder: str, path: str) -> None:
    """Fit the spending tree on every clean row that has all features, and save it to ``path`` with
    the medians and category codes of the training table. Blood pressure, which
    many export files lack, is no feature."""
    imputed, medians = imputed_table(raw_purchases(spark, folder))
    labelled = materialize(evenly_dealt(outcome_labelled(drop_invalid(imputed, S.CRITICAL_COLUMNS))))
    features = [f for f in model_features(labelled.columns)["tree"] if f not in S.OPTIONAL_COLUMNS]
    preparation = FeaturePipeline.fit(labelled, S.CATEGORICAL_COLUMNS, features, {c: m for c, m in medians.items() if c in features})
    rows = preparation.transform(labelled).where(_scorable())
    M.decision_tree(rows, S.OUTCOME, seed=S.SPLIT_SEED).write().save(f"{path}/tree")
    preparation.save(f"{path}/preparation")


def _scorable():
    """Rows with all that the model needs: critical values and categories."""
    present = [F.col(c).isNotNull() & (F.col(c) != 0) for c in S.CRITICAL_COLUMNS] + [F.col(c).isNotNull() for c in S.CATEGORICAL_COLUMNS]
    return reduce(lambda a, b: a & b, present) & ~F.isnan("PurchaseAmount")


def score_rows(rows: DataFrame, path: str) -> DataFrame:
    """Add ``prediction`` (1.0 for an above-median spender) and ``probability`` by the saved model.
    Both are NULL where a critical value or a category is missing."""
    preparation = FeaturePipeline.load(rows.sparkSession, f"{path}/preparation")
    scored = M.score_tree(DecisionTreeClassificationModel.load(f"{path}/tree"), preparation.transform(rows))
    ok = F.coalesce(_scorable(), F.lit(False))
    return scored.withColumns({c: F.when(ok, F.col(c)) for c in ("prediction", "probability")})


def new_export_scoring(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Score every accepted row of the newly loaded export files. ``model`` names a saved model;
    without it, one is trained and saved first."""
    if model is None:
        model = scratch_path(spark, "spender-model")
        train_spender_model(spark, folder, model)
    return score_rows(loaded_feed_rows(spark, folder), model).select("file_id", "line_no", "CustomerID", "prediction", "probability")
