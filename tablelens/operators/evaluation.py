"""Model evaluation over any scored table: exact ROC AUC, accuracy, confusion
counts and grids, regression metrics and residuals.

The AUC is exact: scores are reduced to one row per distinct score with its
positive and negative counts. A provably small reduction is summed in one
place; a large one gets the negatives below each score from range-bucketed
running totals (see ``quantiles``), so no task sees all scores.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators import quantiles as Q


def _auc_from_sorted(points: list[tuple[float, int, int]]) -> tuple[int, int, float | None]:
    p = sum(x[1] for x in points)
    n = sum(x[2] for x in points)
    num, below = 0.0, 0
    # Spark's order: NULL lowest, NaN above every number.
    def order(x):
        v = x[0]
        return (v is not None, v is not None and math.isnan(v), 0.0 if v is None or math.isnan(v) else v)

    for _, pos, neg in sorted(points, key=order):
        num += pos * (below + neg / 2.0)
        below += neg
    return p, n, (num / (p * n) if p and n else None)


def roc_auc(scored: DataFrame, label: str, score: str, group: str | None = None) -> DataFrame:
    """Area under the ROC curve per ``group`` (or overall): the share of
    (positive, negative) pairs where the positive scores higher, ties counting
    one half. Columns: [group], positives, negatives, auc (NULL when a class is
    absent). Labels are 1 for positive, anything else negative.

    Scores are first reduced to (score, positives, negatives). When at most
    SMALL_HISTOGRAM_ROWS distinct scores exist (proven by fetching one more),
    the curve is summed in one place; otherwise the negatives below each score
    come from range-bucketed running totals.
    """
    spark = scored.sparkSession
    g = F.col(group) if group else F.lit("all")
    base = scored.select(g.cast("string").alias("_g"), F.col(score).cast("double").alias("_s"),
                         (F.col(label) == 1).alias("_pos"))
    # kept, so that a curve too large for one place isn't counted twice
    hist = base.groupBy("_g", "_s").agg(
        F.count_if(F.col("_pos")).alias("pos"), F.count_if(~F.col("_pos")).alias("neg")
    ).persist()
    out = []
    try:
        small = hist.limit(Q.SMALL_HISTOGRAM_ROWS + 1).collect()
        if len(small) <= Q.SMALL_HISTOGRAM_ROWS:
            by_group: dict[str, list[tuple[float, int, int]]] = {}
            for r in small:
                by_group.setdefault(r["_g"], []).append((r["_s"], int(r["pos"]), int(r["neg"])))
            for k, pts in by_group.items():
                out.append((k, *_auc_from_sorted(pts)))
        else:
            distinct = {r["_g"]: int(r["d"]) for r in hist.groupBy("_g").agg(F.count(F.lit(1)).alias("d")).collect()}
            # NULL scores rank below all others; they are one row for each group.
            missing = {r["_g"]: (int(r["pos"]), int(r["neg"])) for r in hist.where("_s IS NULL").collect()}
            cum = Q.running_totals(hist.where("_s IS NOT NULL"), "_g", "_s", ["neg"], distinct)
            per = cum.groupBy("_g").agg(
                F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("_num"),
            )
            for r in per.collect():
                pos, neg = missing.pop(r["_g"], (0, 0))
                num = float(r["_num"]) + int(r["positives"]) * neg + pos * neg / 2.0
                p, n = int(r["positives"]) + pos, int(r["negatives"]) + neg
                out.append((r["_g"], p, n, num / (p * n) if p and n else None))
            out += [(g_, p, n, 0.5 if p and n else None) for g_, (p, n) in missing.items()]
    finally:
        hist.unpersist()
    df = spark.createDataFrame(out, "_g string, positives bigint, negatives bigint, auc double")
    if group:
        return df.withColumnRenamed("_g", group)
    if not out:
        return spark.createDataFrame([(0, 0, None)], "positives bigint, negatives bigint, auc double")
    return df.drop("_g")


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: scored_rows, matches and accuracy (NULL with no rows)."""
    agg = scored.agg(F.count(F.lit(1)).alias("scored_rows"),
                     F.count_if(F.col(label) == F.col(prediction)).alias("matches"))
    return agg.select(
        F.col("scored_rows").cast("bigint"), F.col("matches").cast("bigint"),
        F.try_divide(F.col("matches").cast("double"), F.col("scored_rows")).alias("accuracy"),
    )


def confusion_counts(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Counts of the (label, prediction) pairs that occur, ordered by both."""
    return (
        scored.groupBy(label, prediction).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .orderBy(label, prediction)
    )


def confusion_matrix(scored: DataFrame, label: str, prediction: str = "prediction", cast: str = "double") -> DataFrame:
    """Zero-filled square grid over the classes in either column: one row per
    (actual, predicted) pair with row_count.

    The zero cells are filled in from the classes seen.
    """
    counts = scored.groupBy(F.col(label).cast(cast).alias("actual"), F.col(prediction).cast(cast).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # the grid is the result, so its classes fit one row
    classes = F.array_distinct(F.flatten(F.collect_set(F.array("actual", "predicted"))))
    grid = counts.agg(classes.alias("c")).select(F.explode("c").alias("actual"), "c").select("actual", F.explode("c").alias("predicted"))
    same = grid["actual"].eqNullSafe(counts["actual"]) & grid["predicted"].eqNullSafe(counts["predicted"])
    return grid.join(counts, same, "left").select(
        grid["actual"], grid["predicted"], F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")
    )


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, rmse and r2 (1 - mean squared error / population
    variance of the label; NULL when the variance or the row count is 0)."""
    e = F.col(label) - F.col(prediction)
    agg = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(e * e).alias("mse"), F.var_pop(label).alias("vy"))
    return agg.select(
        F.col("test_rows").cast("bigint"), F.sqrt("mse").alias("rmse"),
        F.when(F.col("vy") > 0, 1 - F.col("mse") / F.col("vy")).alias("r2"),
    )


def residuals(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Add ``residual`` = label - prediction."""
    return scored.withColumn("residual", F.col(label) - F.col(prediction))
