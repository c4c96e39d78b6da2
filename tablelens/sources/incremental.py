"""Loading export files once each, durably, with resume after a stop.

Each run takes the delivered files not yet in the ledger (optionally only
those arrived up to a time), marks resends (a file name already loaded, or an
earlier file of the same name in this run), and writes, in order:
accepted rows to ``rows/batch=<n>/run=<id>``, rejected lines to ``rejects/...``,
the ledger rows of its files to ``ledger/...``, and last one row to
``commits/...``. That single row is the commit: readers take only what a
committed run wrote. After a run that stopped before it, even halfway through the
ledger's files, the next run uses batch number ``n`` again under an id of its own, so no
file is loaded twice or skipped. Nothing that a run wrote is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.sources import feed

LEDGER_SCHEMA = ("file_id bigint, file_name string, status string, rows_loaded bigint, rows_rejected bigint, "
                 "declared_match boolean, batch int")
LEDGER_COLUMNS = [field.split()[0] for field in LEDGER_SCHEMA.split(", ")]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # a folder that is not there yet is empty; anything else is a failure
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed_runs(spark: SparkSession, target: str) -> DataFrame:
    """``batch`` and ``run`` of every committed run."""
    return _read(spark, f"{target}/commits", "batch int, run string")


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Files recorded as finished, with their batch number."""
    ledger = _read(spark, f"{target}/ledger", LEDGER_SCHEMA + ", run string")
    return ledger.join(committed_runs(spark, target), ["batch", "run"], "left_semi").select(*LEDGER_COLUMNS)


def _read_committed(spark: SparkSession, target: str, name: str, after_batch: int) -> DataFrame:
    rows = spark.read.parquet(f"{target}/{name}").where(F.col("batch") > after_batch)
    return rows.join(committed_runs(spark, target), ["batch", "run"], "left_semi").drop("batch", "run")


def read_loaded_rows(spark: SparkSession, target: str, after_batch: int = -1) -> DataFrame:
    """Accepted rows of committed runs, if wanted only of later batches than a given one."""
    return _read_committed(spark, target, "rows", after_batch)


def read_rejected_lines(spark: SparkSession, target: str) -> DataFrame:
    """The quarantine: rejected lines of committed runs."""
    return _read_committed(spark, target, "rejects", -1)


def load_new_files(
    spark: SparkSession, files: DataFrame, lines: DataFrame, target: str, arrived_until=None
) -> DataFrame:
    """Load the files not yet in the ledger and return the run's ledger rows."""
    ledger = read_ledger(spark, target)
    last = committed_runs(spark, target).agg(F.max("batch")).first()[0]
    batch, run = 0 if last is None else int(last) + 1, f"r{uuid.uuid4().hex}"
    pending = files.join(ledger.select("file_id"), "file_id", "left_anti")
    if arrived_until is not None:
        pending = pending.where(F.col("arrived_at") <= F.lit(arrived_until).cast("timestamp"))
    if last is not None and pending.isEmpty():
        return ledger.where("false")
    taken_names = ledger.where(F.col("status") == "loaded").select("file_name").distinct()
    first = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    marked = (
        pending.join(taken_names.withColumn("_seen", F.lit(True)), "file_name", "left")
        .withColumn("_take", (F.row_number().over(first) == 1) & F.col("_seen").isNull())
    )
    pending_lines = lines.join(pending.select("file_id"), "file_id", "left_semi")
    place = f"batch={batch}/run={run}"
    judged = feed.judged_lines(pending_lines, pending).persist()
    try:
        loaded_ids = marked.where("_take").select("file_id")
        accepted = feed.accepted_rows(judged).join(loaded_ids, "file_id", "left_semi")
        rejected = feed.rejected_lines(judged).join(loaded_ids, "file_id", "left_semi")
        accepted.write.parquet(f"{target}/rows/{place}")
        rejected.write.parquet(f"{target}/rejects/{place}")
        counts = judged.groupBy("file_id").agg(
            F.count_if(F.col("status") == "accepted").alias("acc"),
            F.count_if(F.col("status") == "rejected").alias("rej"),
            F.count(F.lit(1)).alias("body_lines"),
        )
        take = F.col("_take")
        entries = marked.join(counts, "file_id", "left").select(
            "file_id", "file_name",
            F.when(take, "loaded").otherwise("skipped_resend").alias("status"),
            F.when(take, F.coalesce("acc", F.lit(0))).otherwise(0).cast("bigint").alias("rows_loaded"),
            F.when(take, F.coalesce("rej", F.lit(0))).otherwise(0).cast("bigint").alias("rows_rejected"),
            F.when(take & F.col("declared_rows").isNotNull(),
                   F.col("declared_rows") == F.coalesce("body_lines", F.lit(0))).alias("declared_match"),
            F.lit(batch).cast("int").alias("batch"),
        )
        entries.write.parquet(f"{target}/ledger/{place}")
        marker = spark.range(1, numPartitions=1).select(F.current_timestamp().alias("committed_at"))
        marker.write.parquet(f"{target}/commits/{place}")
    finally:
        judged.unpersist()
    return read_ledger(spark, target).where(F.col("batch") == batch)
