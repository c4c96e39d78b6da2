"""As-of join: the state that each row's key had at the row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_as_of(rows: DataFrame, states: DataFrame, key: str, at: str, since: str, state: str = "state") -> DataFrame:
    """``rows`` with a column ``state``: that of the key's latest row of ``states`` whose ``since`` is
    at or before the row's ``at``, NULL if there is none. ``states`` holds ``key``, ``since`` and
    the struct ``state``, one row for each key and moment; rows keep their repeats.

    Rows and states are sorted together, so the work is linear however many states a key has.
    They are sorted month by month, and each month starts from the key's last earlier state,
    so that a key with very many states is spread over several tasks. A row without key or
    time has no state.
    """
    row_type, state_type = rows.schema.simpleString(), states.schema[state].dataType
    taken = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"),
                        F.struct("*").alias("_row"), F.lit(None).cast(state_type).alias("_state"))
    given = states.select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_kind"),
                          F.lit(None).cast(row_type).alias("_row"), F.col(state).alias("_state"))
    events = taken.unionByName(given).withColumn("_month", F.trunc("_at", "month"))

    last = F.max_by("_state", F.when(F.col("_kind") == 0, F.col("_at")))
    earlier = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    starts = events.groupBy("_key", "_month").agg(last.alias("_last"))
    starts = starts.select("_key", "_month", F.last("_last", ignorenulls=True).over(earlier).alias("_start"))

    so_far = Window.partitionBy("_key", "_month").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where("_kind = 1")
    found = within.join(starts, ["_key", "_month"], "left")
    return found.select("_row.*", F.coalesce("_state", "_start").alias(state))
