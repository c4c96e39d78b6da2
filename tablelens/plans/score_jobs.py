"""Estimates for missing spending scores, from a customer's other attributes.

A single median for all missing scores piles them up at one value and distorts every
label made from the score. Here a linear model estimates each one. Customers are dealt
into two halves, and each half's estimates come from the model fitted on the other, so that
repeated rows of a customer never give their own score away.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.functions.columns import is_missing
from tablelens.operators import models
from tablelens.operators import quantiles as Q
from tablelens.operators.spellings import plain_form
from tablelens.plans.common import raw_purchases
from tablelens.session import deliver, materialize

SCORE = "SpendingScore"
NUMBERS = ["Age", "AnnualIncome", "TotalPurchases", "PurchaseAmount", "BloodPressure"]
#: Values are limited to the outer two of these percentiles; the middle one stands in for missing ones.
PERCENTILES = [0.02, 0.5, 0.98]
#: A value above this many times its upper limit is implausible and taken as missing.
IMPLAUSIBLE = 3.0
#: Each category column's most frequent values with an effect of their own; the others share one.
OWN_EFFECTS = 40
RIDGE = 0.001


def _number_features(column: str, limits: list[float | None]) -> list[Column]:
    """The value within its limits, its logarithm, and whether it is missing."""
    low, middle, high = limits
    if high is None:
        return []
    value = F.col(column).cast("double")
    known = F.coalesce((value > 0) & (value <= IMPLAUSIBLE * high), F.lit(False))
    held = F.when(known, F.least(F.greatest(value, F.lit(low)), F.lit(high))).otherwise(F.lit(middle))
    return [held, F.log(held), F.when(known, 0.0).otherwise(1.0)]


def _category_features(known: DataFrame, column: str) -> list[Column]:
    """One indicator for each of the most frequent values, whatever their spelling."""
    form = F.coalesce(plain_form(F.col(column)), F.lit(""))
    frequent = known.groupBy(form.alias("form")).count().orderBy(F.desc("count"), "form").limit(OWN_EFFECTS).collect()
    return [F.when(form == r.form, 1.0).otherwise(0.0) for r in frequent]


def score_estimates(known: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``estimate``, by a model fitted on the rows of ``known``, all of which have a score.
    Estimates stay within the scores of ``known``; without any they are NULL."""
    least, greatest = known.agg(F.min(SCORE).cast("double"), F.max(SCORE).cast("double")).first()
    if least is None:
        return rows.withColumn("estimate", F.lit(None).cast("double"))
    if least == greatest:
        return rows.withColumn("estimate", F.lit(least))
    positive = known.select([F.when(F.col(c) > 0, F.col(c)).alias(c) for c in NUMBERS])
    limits = Q.approx_quantiles(positive, NUMBERS, PERCENTILES)
    features = [f for c in NUMBERS for f in _number_features(c, limits[c])]
    features += [f for c in S.CATEGORICAL_COLUMNS for f in _category_features(known, c)]
    vector = array_to_vector(F.array(*features))
    train = known.select(F.col(SCORE).cast("double").alias("label"), vector.alias("features"))
    model = models.linear_regression(train, "label", reg=RIDGE)
    held = F.least(F.greatest("prediction", F.lit(least)), F.lit(greatest))
    return model.transform(rows.withColumn("features", vector)).select(*rows.columns, held.alias("estimate"))


def cross_estimates(table: DataFrame) -> DataFrame:
    """Every row with an estimate of its score, from a model that has seen no row of its customer.
    NULL only where the other half of the customers has no known score at all."""
    half = F.pmod(F.xxhash64(S.KEY), F.lit(2))
    known = ~is_missing(SCORE)
    parts = [score_estimates(table.where(known & (half != i)), table.where(half == i)) for i in (0, 1)]
    return parts[0].unionByName(parts[1])


def estimation_errors(estimated: DataFrame) -> DataFrame:
    """Mean absolute error over known scores: of the estimates, and of the known scores' median."""
    known = estimated.where(~is_missing(SCORE))
    median = F.lit(Q.exact_quantiles(known, [SCORE], [0.5])[SCORE][0]).cast("double")
    return known.agg(F.count("*").alias("known_scores"), F.avg(F.abs(F.col(SCORE) - F.col("estimate"))).alias("estimate_error"),
                     F.avg(F.abs(F.col(SCORE) - median)).alias("median_error"))


def missing_score_estimation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Customer, stored score and estimated score of every purchase row. Written to ``output`` (a new
    folder by default): ``purchases``, the table with missing scores replaced by their
    estimates, and ``errors``, the estimates' mean absolute error beside the median's."""
    estimated = materialize(cross_estimates(raw_purchases(spark, folder).select(*S.PURCHASE_COLUMNS)))
    filled = F.when(is_missing(SCORE), F.col("estimate")).otherwise(F.col(SCORE).cast("double"))
    purchases = estimated.withColumn(SCORE, filled).select(*S.PURCHASE_COLUMNS)
    deliver(spark, "score-estimates", {"purchases": purchases, "errors": estimation_errors(estimated)}, output)
    return estimated.select(S.KEY, SCORE, "estimate")
