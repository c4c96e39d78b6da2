"""Bounded training samples and folds for models that are fitted in one process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups whose shares of a sample are broadcast; more are joined.
MOST_GROUPS = 10_000


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows, never many more, shared evenly between the groups.

    Rows are chosen by a hash of their key, so the sample is the same in every
    run. Groups smaller than their share are taken whole. The groups' shares are
    broadcast where they are few, so that the rows themselves aren't shuffled.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.col(group).alias("_group")).count()
    sizes = counts.limit(MOST_GROUPS + 1).collect()
    if not sizes:
        return df
    few = len(sizes) <= MOST_GROUPS
    if few:
        counts = F.broadcast(spark.createDataFrame(sizes, counts.schema))
    groups = len(sizes) if few else counts.count()
    share = counts.select("_group", F.least(F.lit(1.0), F.lit(rows / groups) / F.col("count")).alias("_share"))
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.join(share, df[group] == share["_group"]).where(place < F.col("_share")).select(df["*"]).limit(2 * rows)
