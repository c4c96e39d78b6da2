"""Streaming jobs over the profile change feed.

The feed arrives in arrival (received_at) order. Repeated deliveries are
whole-row copies, so they share received_at; deduplicating on update_id within
a watermark on received_at therefore drops every copy while keeping the
deduplication state bounded to the watermark delay.

Every job keeps its progress and state in the query checkpoint and writes
through the idempotent batch sink, so stopping and restarting resumes exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens import schema as S
from tablelens.streaming import sinks

# How far out of arrival order a repeated delivery may come and still be
# recognised as a copy.
DEDUP_DELAY = "2 days"
# A change counts in its hourly window if it arrives within this long after
# the window closes; later ones are only counted as late_dropped.
ALLOWED_LATENESS_SECONDS = 24 * 3600

UPDATES_SCHEMA = (
    "update_id bigint, CustomerID bigint, op string, changed_at timestamp, received_at timestamp, "
    "Age int, Gender string, AnnualIncome int, SpendingScore int, PurchaseCategory string, "
    "TotalPurchases int, PurchaseAmount double, BloodPressure int"
)
ZERO_COLUMNS = [c for c in S.PROFILE_COLUMNS if c not in S.CATEGORICAL_COLUMNS]


def read_update_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def distinct_stream(updates: DataFrame) -> DataFrame:
    """Each update_id once (copies share received_at)."""
    return updates.withWatermark("received_at", DEDUP_DELAY).dropDuplicatesWithinWatermark(["update_id"])


def _run(df: DataFrame, mode: str, sink_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: sinks.write_batch(batch, sink_path, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- quality counts
def quality_count_stream(updates: DataFrame) -> DataFrame:
    """Running rows_seen, null_count and zero_count per profile column over the
    distinct upsert changes."""
    ups = distinct_stream(updates).where(F.col("op") == "upsert")
    items = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null"),
            (F.col(c) == 0 if c in ZERO_COLUMNS else F.lit(None).cast("boolean")).alias("is_zero"),
        )
        for c in S.PROFILE_COLUMNS
    ])
    cells = ups.select(F.inline(items))
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_if(F.col("is_null")).alias("null_count"),
        F.count_if(F.col("is_zero")).alias("zero_count"),
    )


def start_quality_counts(updates: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _run(quality_count_stream(updates), "update", sink_path, checkpoint, available_now)


def read_quality_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current counts: the latest emitted row per column."""
    latest = sinks.latest_per_key(sinks.read_batches(spark, sink_path), ["column_name"])
    return latest.select(
        "column_name", F.col("rows_seen").cast("bigint"), F.col("null_count").cast("bigint"),
        F.when(F.col("column_name").isin(ZERO_COLUMNS), F.col("zero_count")).cast("bigint").alias("zero_count"),
    )


# ---------------------------------------------------------------- hourly windows
def window_count_stream(updates: DataFrame) -> DataFrame:
    """Per UTC hour of changed_at: upserts and deletes arriving within the
    allowed lateness after the hour closes, and late_dropped for later ones.
    Lateness is judged per change from its own times, so the counts do not
    depend on batch boundaries."""
    d = distinct_stream(updates)
    start = F.date_trunc("hour", F.col("changed_at"))
    end = start + F.expr("INTERVAL 1 HOUR")
    late = F.col("received_at") > end + F.expr(f"INTERVAL {ALLOWED_LATENESS_SECONDS} SECONDS")
    rows = d.select(start.alias("window_start"), end.alias("window_end"), late.alias("late"), "op", "received_at")
    return rows.groupBy("window_start", "window_end").agg(
        F.count_if(~F.col("late") & (F.col("op") == "upsert")).alias("upserts"),
        F.count_if(~F.col("late") & (F.col("op") == "delete")).alias("deletes"),
        F.count_if(F.col("late")).alias("late_dropped"),
        F.max("received_at").alias("last_arrival"),
    )


def start_update_windows(updates: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _run(window_count_stream(updates), "update", sink_path, checkpoint, available_now)


def read_update_windows(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current window counts: the latest emitted row per window."""
    latest = sinks.latest_per_key(sinks.read_batches(spark, sink_path), ["window_start"])
    return latest.select(
        "window_start", "window_end", F.col("upserts").cast("bigint"), F.col("deletes").cast("bigint"),
        F.col("late_dropped").cast("bigint"),
    )


def final_window_stream(updates: DataFrame) -> DataFrame:
    """On-time upserts and deletes per hourly window, each window emitted once,
    when it is final (append mode).

    The watermark is on changed_at with a delay of one hour plus the allowed
    lateness. Because the feed arrives in received_at order and no change is
    received before it happens, a change that arrives in time for its window is
    never behind this watermark, and once the watermark passes a window's end no
    on-time change for it can still arrive.
    """
    end = F.date_trunc("hour", F.col("changed_at")) + F.expr("INTERVAL 1 HOUR")
    on_time = updates.where(F.col("received_at") <= end + F.expr(f"INTERVAL {ALLOWED_LATENESS_SECONDS} SECONDS"))
    # One watermark serves the deduplication (copies share changed_at) and the
    # windows.
    on_time = (
        on_time.withWatermark("changed_at", f"{ALLOWED_LATENESS_SECONDS + 3600} seconds")
        .dropDuplicatesWithinWatermark(["update_id"])
    )
    return on_time.groupBy(F.window("changed_at", "1 hour")).agg(
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "upserts", "deletes"
    )


def start_final_windows(updates: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _run(final_window_stream(updates), "append", sink_path, checkpoint, available_now)


def read_final_windows(spark: SparkSession, sink_path: str) -> DataFrame:
    """Windows emitted as final so far (each appears in exactly one batch)."""
    return sinks.read_batches(spark, sink_path, "window_start timestamp, window_end timestamp, upserts bigint, "
                                                "deletes bigint, batch int").drop("batch")


# ---------------------------------------------------------------- current state
def state_stream(updates: DataFrame) -> DataFrame:
    """Latest change per customer by (changed_at, update_id), kept in the
    streaming state store: a late or repeated older change never replaces a
    newer one, and a winning delete stays as a tombstone so an older upsert
    arriving later cannot revive the customer."""
    win = F.max(F.struct("changed_at", "update_id", "op", *S.PROFILE_COLUMNS)).alias("w")
    return updates.groupBy("CustomerID").agg(win)


def start_state_upsert(updates: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _run(state_stream(updates), "update", sink_path, checkpoint, available_now)


def read_current_state(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current customer table: the latest state per customer, deletes removed."""
    latest = sinks.latest_per_key(sinks.read_batches(spark, sink_path), ["CustomerID"])
    return latest.where(F.col("w.op") != "delete").select(
        "CustomerID", *[F.col(f"w.{c}").alias(c) for c in S.PROFILE_COLUMNS],
        F.col("w.changed_at").alias("changed_at"), F.col("w.update_id").alias("update_id"),
    )
