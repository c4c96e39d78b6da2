"""An idempotent, durable micro-batch sink.

Each micro-batch is written to its own folder ``<path>/batch=<id>`` with
overwrite, so a batch that Spark replays after a failure replaces its own
earlier output instead of adding to it; together with the query checkpoint
this gives exactly-once output. Readers reconcile the batches (latest row per
key), which keeps every write proportional to the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (replays overwrite it)."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All written batches, with the batch id as column ``batch``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key (rows within one batch are one
    per key). One shuffle by key; a key's rows are few (one per batch that
    touched it)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return batches.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")
