"""Baseline models: a Gini decision tree, an elastic-net logistic regression
and a ridge regression, fitted with Spark MLlib (or, for one-feature ridge, the
closed form MLlib's solver reaches, from one aggregate)."""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decision_tree(
    train: DataFrame, label: str, features: str = "features", max_depth: int = 5, max_bins: int = 32, seed: int = 42
) -> DecisionTreeClassificationModel:
    """Fit a binary Gini classification tree."""
    return DecisionTreeClassifier(
        labelCol=label, featuresCol=features, maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed
    ).fit(train)


def score_tree(model: DecisionTreeClassificationModel, rows: DataFrame) -> DataFrame:
    """Add prediction, probability (class-1 share of training rows in the
    row's leaf) and raw_score (their class-1 count)."""
    out = model.transform(rows)
    return out.withColumn("probability", vector_to_array("probability")[1]).withColumn(
        "raw_score", vector_to_array("rawPrediction")[1]
    )


def feature_importances(model, names: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) per named feature, in feature order."""
    imp = model.featureImportances.toArray()
    return [(n, float(imp[i]) if i < len(imp) else 0.0) for i, n in enumerate(names)]


def logistic_regression(
    train: DataFrame, label: str, features: str = "features", max_iter: int = 10, reg: float = 0.3,
    elastic_net: float = 0.8, threshold: float = 0.5,
) -> LogisticRegressionModel:
    """Fit a binomial elastic-net logistic model on standardised features."""
    return LogisticRegression(
        labelCol=label, featuresCol=features, family="binomial", maxIter=max_iter, regParam=reg,
        elasticNetParam=elastic_net, threshold=threshold, standardization=True,
    ).fit(train)


def score_logistic(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add margin, probability of class 1 and the predicted class (INT)."""
    out = model.transform(rows)
    return (
        out.withColumn("margin", vector_to_array("rawPrediction")[1])
        .withColumn("probability", vector_to_array("probability")[1])
        .withColumn("prediction", F.col("prediction").cast("int"))
    )


def logistic_coefficients(model: LogisticRegressionModel, names: list[str]) -> list[tuple[str, float]]:
    """(feature, coefficient) in original feature units."""
    coef = model.coefficients.toArray()
    return [(n, float(coef[i])) for i, n in enumerate(names)]


def odds_ratios(model: LogisticRegressionModel, names: list[str]) -> DataFrame:
    """Feature, coefficient and odds ratio exp(coefficient), highest odds ratio
    first (ties by feature position), with rank; no intercept row."""
    coefs = logistic_coefficients(model, names)
    order = sorted(range(len(coefs)), key=lambda i: (-math.exp(coefs[i][1]), i))
    rows = [(coefs[i][0], coefs[i][1], math.exp(coefs[i][1]), r + 1) for r, i in enumerate(order)]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "feature string, coefficient double, odds_ratio double, rank int")


def linear_regression(train: DataFrame, label: str, features: str = "features", reg: float = 0.3) -> LinearRegressionModel:
    """Fit a ridge (L2) linear regression with MLlib on a vector column."""
    return LinearRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=0.0).fit(train)


def ridge_one_feature(train: DataFrame, x: str, y: str, reg: float = 0.3) -> tuple[float | None, float | None]:
    """Ridge regression of ``y`` on one feature ``x`` with MLlib's scaling of the
    penalty: slope = cov(x, y) / (var(x) (1 + reg / sd(y))), population moments;
    intercept = mean(y) - slope mean(x). One aggregate over the training rows.
    Returns (slope, intercept); None where a divisor is 0."""
    r = train.agg(
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.stddev_pop(y).alias("sy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
    ).first()
    if r["vx"] is None or r["vx"] == 0 or r["sy"] is None or r["sy"] == 0:
        return None, None
    slope = r["cxy"] / (r["vx"] * (1.0 + reg / r["sy"]))
    intercept = r["my"] - slope * r["mx"]
    if math.isnan(slope):
        return None, None
    return float(slope), float(intercept)


def kmeans(rows: DataFrame, k: int, features: str = "features", seed: int = 42, max_iter: int = 50) -> KMeansModel:
    """Fit k-means (squared distances, k-means|| start)."""
    return KMeans(k=k, featuresCol=features, predictionCol="segment", seed=seed, maxIter=max_iter).fit(rows)
