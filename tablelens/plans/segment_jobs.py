"""Customer segments by age, income and spending score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import models as M
from tablelens.operators import quantiles as Q
from tablelens.operators.features import assemble
from tablelens.plans.common import clean_purchases
from tablelens.session import deliver, evenly_dealt, materialize

SEGMENT_COLUMNS = ["Age", "AnnualIncome", "SpendingScore"]
SEGMENTS = 5
#: Values beyond these percentiles are taken as them, so that implausible ones form no segment.
LIMITS = (0.01, 0.99)


def scaled(df: DataFrame, columns: list[str], limits: tuple[float, float] = LIMITS, suffix: str = "_scaled") -> DataFrame:
    """Add each column limited to two of its percentiles, with mean 0 and standard deviation 1
    (0 throughout for a constant column)."""
    bounds = Q.exact_quantiles(df, columns, list(limits))
    held = {c: F.least(F.greatest(F.col(c).cast("double"), F.lit(bounds[c][0])), F.lit(bounds[c][1])) for c in columns}
    moments = df.agg(*[f(held[c]).alias(f"{n}_{c}") for c in columns for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    return df.withColumns({c + suffix: (held[c] - F.lit(moments[f"mean_{c}"])) / F.lit(moments[f"sd_{c}"] or 1.0) for c in columns})


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Size and mean values of each segment."""
    return segmented.groupBy("segment").agg(F.count("*").alias("row_count"), *[F.avg(c).alias(f"mean_{c}") for c in SEGMENT_COLUMNS])


def customer_segments(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every clean row with its segment (0 to 4, by k-means). The segments' sizes and means are
    written to ``segment_summary`` in ``output`` (a new folder by default)."""
    clean = materialize(evenly_dealt(clean_purchases(spark, folder).select("CustomerID", *SEGMENT_COLUMNS)))
    rows = scaled(clean, SEGMENT_COLUMNS)
    vectors = assemble(rows, [c + "_scaled" for c in SEGMENT_COLUMNS], handle_invalid="skip").persist()
    if vectors.isEmpty():
        return clean.withColumn("segment", F.lit(0))
    model = M.kmeans(vectors.select("features"), SEGMENTS)
    vectors.unpersist()
    segmented = model.transform(vectors).select("CustomerID", *SEGMENT_COLUMNS, "segment")
    deliver(spark, "customer-segments", {"segment_summary": segment_summary(segmented)}, output)
    return segmented
