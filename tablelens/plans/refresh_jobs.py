"""Keeping the purchase profile table fresh from two sources at once: export files
and the change feed. The newest record of each customer wins by its own time,
whichever source it came from and whenever it arrived.

A store folder holds the state between runs:

- ``feed/``: the export files loaded so far (see ``sources/incremental.py``)
- ``newest/run=<id>``: the newest timed record of each customer, deletes included
- ``table/run=<id>``: the refreshed profile table
- ``commits/run=<id>``: one row, written last, that makes a run's tables the current ones

A run reads only files and changes that no earlier run has merged. Tables are written
as new versions beside the old ones; a run that stopped halfway leaves nothing that
later runs would read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators.changes import DELETE, newest_records
from tablelens.session import scratch_path
from tablelens.sources import incremental
from tablelens.sources.tables import read_table

#: The guest account: each of its rows stays.
GUEST = S.GUEST

#: Time, then changes before export rows, then the change's id or the file and line.
ORDER = "struct<at: timestamp, source: int, first: bigint, second: bigint>"


def _current(spark: SparkSession, store: str) -> Row | None:
    """The latest committed run: its id, the last file batch and the last change merged."""
    try:
        commits = spark.read.schema("number int, last_batch int, last_change bigint, run string").parquet(f"{store}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.orderBy(F.desc("number")).first()


def _timed(rows: DataFrame, at: str, source: int, first: str, second: str, op: str) -> DataFrame:
    order = F.struct(F.col(at).alias("at"), F.lit(source).alias("source"), F.expr(first).cast("bigint").alias("first"), F.expr(second).cast("bigint").alias("second"))
    return rows.select(S.KEY, order.cast(ORDER).alias("order"), F.expr(op).alias("op"), *S.PROFILE_COLUMNS)


def refresh_profiles(spark: SparkSession, table: DataFrame, updates: DataFrame, files: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Merge new files and changes into the profile table kept in ``store`` and return it.

    ``table`` is the table before the first run; its rows are older than every timed
    record, and those of customers without one stay as they are, repeats included. A
    customer whose newest record is a delete has no row. All rows of the guest account stay,
    and changes to it are ignored. Export rows without a customer are set aside in the
    store's ``quarantine``. Without new files or changes nothing is written.
    """
    before = _current(spark, store)
    merged_batch, merged_change = (before.last_batch, before.last_change) if before else (-1, None)
    incremental.load_new_files(spark, files, lines, f"{store}/feed")
    batch = incremental.committed_runs(spark, f"{store}/feed").agg(F.max("batch")).first()[0]
    last_change = updates.agg(F.max("update_id")).first()[0]
    if before and batch == merged_batch and last_change == merged_change:
        return spark.read.parquet(f"{store}/table/run={before.run}")

    run = f"r{uuid.uuid4().hex}"
    exports = incremental.read_loaded_rows(spark, f"{store}/feed", merged_batch).join(files.select("file_id", "exported_at"), "file_id")
    # ids rise with arrival, so later deliveries have greater ones
    new_changes = updates if merged_change is None else updates.where(F.col("update_id") > merged_change)
    known = exports.where((F.col(S.KEY) != GUEST))
    timed = _timed(known, "exported_at", 0, "file_id", "line_no", "'upsert'").unionByName(
        _timed(new_changes.where(F.col(S.KEY) != GUEST), "changed_at", 1, "update_id", "0", "op")
    )
    if before:
        timed = timed.unionByName(spark.read.parquet(f"{store}/newest/run={before.run}"))
    exports.where(F.col(S.KEY).isNull()).drop("exported_at").write.parquet(f"{store}/quarantine/run={run}")
    newest_records(timed).write.parquet(f"{store}/newest/run={run}")
    newest = spark.read.parquet(f"{store}/newest/run={run}")

    untouched = table.select(*S.PURCHASE_COLUMNS).join(newest.select(S.KEY), S.KEY, "left_anti")
    guests = incremental.read_loaded_rows(spark, f"{store}/feed").where(F.col(S.KEY) == GUEST)
    refreshed = untouched.select(*S.PURCHASE_COLUMNS)
    for part in (newest.where(F.col("op") != DELETE), guests):
        refreshed = refreshed.unionByName(part.select(*S.PURCHASE_COLUMNS))
    refreshed.write.parquet(f"{store}/table/run={run}")
    state = [(before.number + 1 if before else 0, batch, last_change)]
    spark.createDataFrame(state, "number int, last_batch int, last_change bigint").coalesce(1).write.parquet(f"{store}/commits/run={run}")
    return spark.read.parquet(f"{store}/table/run={run}")


def timed_profile_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The purchase profile table refreshed from the export files and the change feed.
    Without ``store`` the first run of a new store is made."""
    tables = [read_table(spark, folder, name) for name in ("customer_purchases", "purchase_updates", "feed_files", "purchase_feed_lines")]
    return refresh_profiles(spark, *tables, store or scratch_path(spark, "profile-store"))
