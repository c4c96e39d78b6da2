"""Change-feed operators: repeated deliveries, latest state per key, and
merging a feed into a profile table.

The latest change per customer is one aggregate: the maximum of the struct
(changed_at, update_id, op, profile...) per key. It is partially aggregated
before the shuffle, so a customer who changes very often costs one row per
task, and whole-row repeated deliveries give the same maximum as one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE = "delete"


def repeated_deliveries(updates: DataFrame, change_id: str = "update_id", key: str = "CustomerID") -> DataFrame:
    """change ids delivered more than once, with their key and delivery count."""
    return (
        updates.groupBy(change_id)
        .agg(F.first(key).alias(key), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
        .select(change_id, key, F.col("deliveries").cast("bigint"))
    )


def latest_changes(
    updates: DataFrame,
    profile: list[str],
    key: str = "CustomerID",
    event_time: str = "changed_at",
    change_id: str = "update_id",
    op: str = "op",
) -> DataFrame:
    """The winning change per key: greatest (event_time, change_id); arrival
    order does not matter. Columns: key, op, profile..., event_time, change_id."""
    win = F.max(F.struct(F.col(event_time), F.col(change_id), F.col(op), *[F.col(c) for c in profile])).alias("w")
    return updates.groupBy(key).agg(win).select(
        key, F.col(f"w.{op}").alias(op), *[F.col(f"w.{c}").alias(c) for c in profile],
        F.col(f"w.{event_time}").alias(event_time), F.col(f"w.{change_id}").alias(change_id),
    )


def latest_state(
    updates: DataFrame, profile: list[str], key: str = "CustomerID", event_time: str = "changed_at",
    change_id: str = "update_id", op: str = "op",
) -> DataFrame:
    """Current profile per key: the winning change, unless it is a delete."""
    latest = latest_changes(updates, profile, key, event_time, change_id, op)
    return latest.where(F.col(op) != DELETE).drop(op)


def upsert_merge(
    table: DataFrame, updates: DataFrame, profile: list[str], key: str = "CustomerID",
    event_time: str = "changed_at", change_id: str = "update_id", op: str = "op",
) -> DataFrame:
    """Merge a change feed into ``table`` (all changes newer than the table):
    rows of unchanged keys are kept as they are, repeats included; every changed
    key gets its latest profile, or no row when its latest change is a delete.

    Applying the same feed again gives the same table. The keys to remove come
    straight from the feed, not from its aggregate: Spark splits a hot key of the
    table only if both sides of the join are plain shuffles. That reads the key
    column of the feed a second time.
    """
    latest = latest_changes(updates, profile, key, event_time, change_id, op)
    kept = table.join(updates.select(key), key, "left_anti")
    current = latest.where(F.col(op) != DELETE).select(*table.columns)
    return kept.select(*table.columns).unionByName(current)


def profile_versions(
    updates: DataFrame, profile: list[str], key: str = "CustomerID", event_time: str = "changed_at",
    change_id: str = "update_id", op: str = "op",
) -> DataFrame:
    """Every version of every profile with its period: ``valid_from`` its change, ``valid_to`` the
    key's next change, deletes included (NULL for the current version).

    Of changes at one moment the greatest id counts. A key's changes are ordered month by
    month, and each month's last one takes the start of the key's next month, so that a
    key with very many changes is spread over several tasks.
    """
    chosen = F.max(F.struct(F.col(change_id), F.col(op), *[F.col(c) for c in profile])).alias("w")
    moments = updates.groupBy(key, event_time).agg(chosen).withColumn("_month", F.trunc(event_time, "month"))
    starts = updates.groupBy(key, F.trunc(event_time, "month").alias("_month")).agg(F.min(event_time).alias("_start"))
    by_month = Window.partitionBy(key).orderBy("_month")
    starts = starts.select(key, "_month", F.lead("_start").over(by_month).alias("_next_month"))
    within = Window.partitionBy(key, "_month").orderBy(event_time)
    periods = moments.withColumn("_next", F.lead(event_time).over(within)).join(starts, [key, "_month"])
    return periods.where(F.col(f"w.{op}") != DELETE).select(
        key, *[F.col(f"w.{c}").alias(c) for c in profile], F.col(f"w.{change_id}").alias(change_id),
        F.col(event_time).alias("valid_from"), F.coalesce("_next", "_next_month").alias("valid_to"),
    )


def newest_records(records: DataFrame, key: str = "CustomerID", order: str = "order") -> DataFrame:
    """One record for each key: that with the greatest ``order`` (a struct, such as time and
    number). Pre-aggregated, so a key with many records costs one row per task."""
    others = [c for c in records.columns if c not in (key, order)]
    best = records.groupBy(key).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("w"))
    return best.select(key, *[F.col(f"w.{c}").alias(c) for c in (order, *others)])
