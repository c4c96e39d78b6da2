"""Session-level helpers: where durable intermediate tables live.

Jobs that cut lineage or keep progress write to the shared folder the cluster
names in ``spark.checkpoint.dir``. The caller owns the session and sets that
folder; nothing here invents a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or an error if none is set."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: durable tables and lineage cuts need a "
            "folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tablelens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame reliably so later jobs neither recompute nor re-sample it.

    Uses a reliable checkpoint in the shared checkpoint folder; the data survive
    the loss of the executors that computed them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses: a reliable checkpoint when
    the session has a shared checkpoint folder, otherwise a persisted copy
    (lost blocks are recomputed from lineage)."""
    try:
        return cut_lineage(df)
    except RuntimeError:
        kept = df.persist()
        kept.count()
        return kept


#: Rows of one partition of a table that is read many times (some 100 MB when cached).
PARTITION_ROWS = 1_000_000


def evenly_dealt(df: DataFrame) -> DataFrame:
    """``df`` in partitions of at most about ``PARTITION_ROWS`` rows, for a table that is kept and read many
    times: those of a scan grow with the table, and one of them takes a row group whole, whatever its size.
    A table without a larger partition is returned as it is."""
    sizes = df.groupBy(F.spark_partition_id().alias("part")).count()
    rows, largest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    return df if largest <= PARTITION_ROWS else df.repartition(-(-rows // PARTITION_ROWS))


def deliver(spark: SparkSession, name: str, outputs: dict[str, DataFrame], folder: str | None = None) -> str:
    """Write each output as a Parquet table ``<folder>/<output>`` and return the folder.

    Without ``folder`` a new one under the shared checkpoint folder is taken. An
    existing table is never replaced: writing over one fails."""
    folder = folder or scratch_path(spark, name)
    for output, df in outputs.items():
        df.write.parquet(f"{folder}/{output}")
    return folder
