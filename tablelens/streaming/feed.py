"""Streaming CSV ingest: export lines arrive file by file and accepted rows are
appended as they arrive.

A file's lines arrive together (one source file per export file, which a file
stream never splits across micro-batches), so each micro-batch carries the
header of every file it holds and is parsed on its own by the batch parser.
Accepted rows and quarantined lines go to per-batch folders, overwritten on
replay, and the checkpoint records which source files were consumed: a
restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelens.sources import feed
from tablelens.streaming import sinks

LINES_SCHEMA = "file_id bigint, line_no int, line string"


def read_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_feed_ingest(
    lines: DataFrame, rows_path: str, rejects_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse each micro-batch of lines and append accepted rows and rejects."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = feed.judged_lines(batch).persist()
        try:
            sinks.write_batch(feed.accepted_rows(judged), rows_path, batch_id)
            sinks.write_batch(feed.rejected_lines(judged), rejects_path, batch_id)
        finally:
            judged.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, rows_path: str) -> DataFrame:
    """All accepted rows appended so far (file_id, line_no and nine columns)."""
    return sinks.read_batches(spark, rows_path).drop("batch")
