"""Who becomes a high spender, or ceases to be one, as profile changes arrive.

Each customer's changes are kept in the stream's state (some 40 bytes a change), because a
change may arrive after later ones and alter what was already reported. A micro-batch reports
the events of every customer it brings changes of, as they now stand; this replaces what
earlier batches reported of that customer. The state store and the batch sink make a restart
resume exactly where the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens.operators.changes import DELETE
from tablelens.streaming import sinks

REPORT = "CustomerID bigint, events array<struct<update_id: bigint, changed_at: timestamp, event: string>>"


def is_high_spender(score_cut: float | None, amount_cut: float | None) -> Column:
    """Whether a change leaves its customer with score and amount at or above the cut-offs. A
    missing value or cut-off isn't, a NaN amount is."""
    reached = (F.col("SpendingScore") >= F.lit(score_cut)) & (F.col("PurchaseAmount") >= F.lit(amount_cut))
    return F.coalesce((F.col("op") != DELETE) & reached, F.lit(False))


def last_of_each_moment(changes: str) -> Column:
    """Of sorted changes at one moment only the last, which has the greatest id."""
    return F.filter(changes, lambda x, i: ~F.get(changes, i + 1)["changed_at"].eqNullSafe(x["changed_at"]))


def turning_points(changes: str) -> Column:
    """The changes after which a customer's standing, False at first, differs from that before."""
    return F.filter(changes, lambda x, i: x["high"] != F.coalesce(F.get(changes, i - 1)["high"], F.lit(False)))


def spender_event_stream(updates: DataFrame, score_cut: float | None, amount_cut: float | None) -> DataFrame:
    """The events of each customer with new changes, micro-batch by micro-batch. Repeated deliveries change nothing."""
    change = F.struct("changed_at", "update_id", is_high_spender(score_cut, amount_cut).alias("high"))
    histories = updates.groupBy("CustomerID").agg(F.sort_array(F.collect_set(change)).alias("changes"))
    turns = histories.withColumn("changes", last_of_each_moment("changes")).withColumn("changes", turning_points("changes"))
    event = lambda x: F.struct(x["update_id"].alias("update_id"), x["changed_at"].alias("changed_at"), F.when(x["high"], "became").otherwise("ceased").alias("event"))
    return turns.select("CustomerID", F.transform("changes", event).alias("events"))


def start_spender_events(
    updates: DataFrame, score_cut: float | None, amount_cut: float | None, sink_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = spender_event_stream(updates, score_cut, amount_cut).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: sinks.write_batch(batch, sink_path, batch_id))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_spender_events(spark: SparkSession, sink_path: str) -> DataFrame:
    """The events as they stand after the batches written so far."""
    reports = sinks.read_batches(spark, sink_path, f"{REPORT}, batch int")
    events = sinks.latest_per_key(reports, ["CustomerID"]).select("CustomerID", F.inline("events"))
    return events.select("update_id", "CustomerID", "changed_at", "event")
