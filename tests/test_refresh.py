"""The timed refresh and the profile history against plain Python, stops and late records."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tablelens import schema as S
from tablelens.plans import change_jobs, feed_jobs, refresh_jobs
from tablelens.session import scratch_path
from tablelens.sources import incremental


def rows_of(df):
    return Counter(repr(tuple(r)) for r in df.select(*S.PURCHASE_COLUMNS).collect())


def expected(spark, table, updates, files, loaded):
    """Winner by own time, computed row by row."""
    exported = {r.file_id: r.exported_at for r in files.collect()}
    best, out = {}, []
    for r in loaded.collect():
        if r.CustomerID == refresh_jobs.GUEST:
            out.append(r)
        elif r.CustomerID is not None:
            best.setdefault(r.CustomerID, []).append(((exported[r.file_id], 0, r.file_id, r.line_no), "upsert", r))
    for r in updates.collect():
        if r.CustomerID != refresh_jobs.GUEST:
            best.setdefault(r.CustomerID, []).append(((r.changed_at, 1, r.update_id, 0), r.op, r))
    for r in table.collect():
        if r.CustomerID not in best:
            out.append(r)
    for records in best.values():
        _, op, r = max(records, key=lambda x: x[0])
        if op != "delete":
            out.append(r)
    return Counter(repr(tuple(r[c] for c in S.PURCHASE_COLUMNS)) for r in out)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return [spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("customer_purchases", "purchase_updates", "feed_files", "purchase_feed_lines")]


def test_one_run_equals_plain_python(spark, sf0001, tables):
    table, updates, files, _ = tables
    got = refresh_jobs.timed_profile_refresh(spark, sf0001)
    assert got.columns == S.PURCHASE_COLUMNS
    assert rows_of(got) == expected(spark, table, updates, files, feed_jobs.loaded_feed_rows(spark, sf0001))


def test_refresh_in_steps_with_a_stop(spark, sf0001, tables, monkeypatch):
    """Arrival in two parts and a run that stops before its commit end with the table of one run."""
    table, updates, files, lines = tables
    store = scratch_path(spark, "steps")
    some = files.orderBy("arrived_at", "file_id").limit(files.count() // 2)
    middle = updates.agg(F.expr("percentile(update_id, 0.4)")).first()[0]
    early = spark.createDataFrame(some.collect(), files.schema)
    refresh_jobs.refresh_profiles(spark, table, updates.where(F.col("update_id") <= middle), early, lines, store)
    first = refresh_jobs._current(spark, store)

    real, calls = refresh_jobs.newest_records, []

    def stopped(records):
        calls.append(1)
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh_jobs, "newest_records", stopped)
    with pytest.raises(RuntimeError):
        refresh_jobs.refresh_profiles(spark, table, updates, files, lines, store)
    monkeypatch.setattr(refresh_jobs, "newest_records", real)
    assert calls and refresh_jobs._current(spark, store) == first

    done = rows_of(refresh_jobs.refresh_profiles(spark, table, updates, files, lines, store))
    assert done == rows_of(refresh_jobs.timed_profile_refresh(spark, sf0001))
    second = refresh_jobs._current(spark, store)
    assert second.number == 1
    # nothing new: nothing written
    assert rows_of(refresh_jobs.refresh_profiles(spark, table, updates, files, lines, store)) == done
    assert refresh_jobs._current(spark, store) == second


def test_late_change_never_replaces_a_newer_export_row(spark):
    """Made-up rows: the change arrives last but was made before the export."""
    profile = "Age int, Gender string, AnnualIncome int, SpendingScore int, PurchaseCategory string, TotalPurchases int, PurchaseAmount double, BloodPressure int"
    rest = [None] * 7
    table = spark.createDataFrame([(1, 20, *rest), (2, 21, *rest)], f"CustomerID bigint, {profile}")
    files = spark.sql("select 7L file_id, 'a.csv' file_name, 'web' source, timestamp'2024-03-02' exported_at, timestamp'2024-03-03' arrived_at, 2 declared_rows")
    header = ",".join(S.PURCHASE_COLUMNS)
    lines = spark.createDataFrame([(7, 1, header), (7, 2, "1,33,,,,,,,"), (7, 3, ",44,,,,,,,")], "file_id bigint, line_no int, line string")
    store = scratch_path(spark, "late")
    kind = f"update_id bigint, CustomerID bigint, op string, changed_at timestamp, received_at timestamp, {profile}"
    none = spark.createDataFrame([], kind)
    ages = lambda df: {r.CustomerID: r.Age for r in df.collect()}
    assert ages(refresh_jobs.refresh_profiles(spark, table, none, files, lines, store)) == {1: 33, 2: 21}
    late = spark.sql("select 1L update_id, 1L CustomerID, 'upsert' op, timestamp'2024-03-01' changed_at, timestamp'2024-03-09' received_at, 55 Age")
    late = none.unionByName(late, allowMissingColumns=True)
    assert ages(refresh_jobs.refresh_profiles(spark, table, late, files, lines, store)) == {1: 33, 2: 21}
    gone = none.unionByName(spark.sql("select 2L update_id, 1L CustomerID, 'delete' op, timestamp'2024-03-02' changed_at, timestamp'2024-03-10' received_at"), allowMissingColumns=True)
    assert ages(refresh_jobs.refresh_profiles(spark, table, late.unionByName(gone), files, lines, store)) == {2: 21}
    assert spark.read.parquet(f"{store}/quarantine").where("Age = 44").count() == 1


def test_profile_history(spark, sf0001, tables):
    history = change_jobs.profile_history(spark, sf0001)
    assert_same_rows(history, sf0001, change_jobs.PROFILE_HISTORY_SQL)
    periods = defaultdict(list)
    for r in history.collect():
        periods[r.CustomerID].append((r.valid_from, r.valid_to))
    for own in periods.values():
        own.sort(key=lambda p: p[0])
        assert all(a < b for a, b in own if b is not None)
        assert all(b is not None and b <= c for (_, b), (c, _) in zip(own, own[1:]))
    current = history.where("valid_to is null").select("CustomerID", "update_id")
    latest = change_jobs.latest_customer_state(spark, sf0001).select("CustomerID", "update_id")
    assert sorted(current.collect()) == sorted(latest.collect())


@pytest.mark.parametrize("table", ["rows", "rejects", "ledger", "commits"])
def test_load_stopped_at_each_write(spark, tables, table, monkeypatch):
    """A load that stops at any of its writes and starts again ends as if it had never stopped."""
    from pyspark.sql import DataFrameWriter

    _, _, files, lines = tables
    few = spark.createDataFrame(files.orderBy("arrived_at", "file_id").limit(3).collect(), files.schema)
    target, real = scratch_path(spark, "stopped-load"), DataFrameWriter.parquet

    def write(self, path, *args, **kwargs):
        if f"/{table}/" in path:
            raise RuntimeError("stopped")
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    with pytest.raises(RuntimeError):
        incremental.load_new_files(spark, few, lines, target)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    assert incremental.read_ledger(spark, target).isEmpty()
    incremental.load_new_files(spark, few, lines, target)
    whole = scratch_path(spark, "whole-load")
    incremental.load_new_files(spark, few, lines, whole)
    for read in (incremental.read_ledger, incremental.read_loaded_rows, incremental.read_rejected_lines):
        assert Counter(repr(r) for r in read(spark, target).collect()) == Counter(repr(r) for r in read(spark, whole).collect())
