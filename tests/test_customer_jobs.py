"""Jobs on customers and on the export files' agreement with the change feed, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators.as_of import state_as_of
from tablelens.plans import cleaning_jobs, customer_jobs, feed_jobs, score_jobs
from tablelens.session import scratch_path

ZERO_IS_MISSING = {"Age", "AnnualIncome", "SpendingScore", "TotalPurchases", "PurchaseAmount"}


def gaps(row) -> int:
    values = row.asDict().items()
    return sum(v is None or (isinstance(v, float) and math.isnan(v)) or (v == 0 and c in ZERO_IS_MISSING) for c, v in values)


def counted(rows):
    return Counter(repr(tuple(r)) for r in rows)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_one_row_per_customer(spark, tables, request):
    folder, output = request.getfixturevalue(tables), scratch_path(spark, "profiles")
    table = spark.read.parquet(f"{folder}/customer_purchases.parquet").select(*S.PURCHASE_COLUMNS).collect()
    got = customer_jobs.one_row_per_customer(spark, folder, output).collect()
    own = defaultdict(list)
    for r in table:
        own[r.CustomerID].append(r)
    assert counted(r for r in got if r.CustomerID == S.GUEST) == counted(own.pop(S.GUEST, []))
    single = [r for r in got if r.CustomerID != S.GUEST]
    assert sorted(r.CustomerID for r in single) == sorted(own)
    for r in single:
        assert repr(r) in map(repr, own[r.CustomerID])
        assert gaps(r) == min(map(gaps, own[r.CustomerID]))
    differing = counted(r for rows in own.values() if len(set(map(repr, rows))) > 1 for r in rows)
    assert counted(spark.read.parquet(f"{output}/conflicting_rows").collect()) == differing


def test_one_row_per_customer_twice_changes_nothing(spark, sf0001):
    once, again = scratch_path(spark, "once"), scratch_path(spark, "again")
    first = customer_jobs.one_row_per_customer(spark, sf0001)
    first.write.parquet(f"{once}/customer_purchases.parquet")
    assert counted(customer_jobs.one_row_per_customer(spark, once, again).collect()) == counted(first.collect())


def test_trends_follow_from_moves(spark, sf001):
    before = 0
    for r in customer_jobs.monthly_profile_trends(spark, sf001).orderBy("month").collect():
        assert r.customers == before + r.joined - r.departed
        before = r.customers


def test_state_as_of(spark):
    """Made-up rows: before the first state, at its moment, in later months, and without key or time."""
    day = lambda m, d: dt.datetime(2024, m, d)
    states = [(1, day(1, 5), "a"), (1, day(1, 9), "b"), (1, day(4, 2), "c"), (2, day(2, 1), "d")]
    states = spark.createDataFrame(states, "id int, since timestamp, v string").select("id", "since", F.struct("v").alias("state"))
    wanted = [(1, day(1, 4), None), (1, day(1, 5), "a"), (1, day(1, 20), "b"), (1, day(3, 1), "b"), (1, day(3, 1), "b"), (1, day(4, 1), "b"),
              (1, day(5, 1), "c"), (2, day(1, 31), None), (2, day(9, 9), "d"), (3, day(9, 9), None), (None, day(9, 9), None), (1, None, None)]
    rows = spark.createDataFrame(wanted, "id int, at timestamp, v string")
    got = state_as_of(rows, states, "id", "at", "since").collect()
    assert len(got) == len(wanted)
    assert all((r.state.v if r.state else None) == r.v for r in got)


def test_audit_of_loaded_files(spark, sf0001):
    audit = feed_jobs.cleaning_audit_after_refresh(spark, sf0001).collect()
    ledger = feed_jobs.feed_incremental_load(spark, sf0001).where("status = 'loaded'").collect()
    assert {(r.file_id, r.file_name): r.rows_before for r in audit} == {(r.file_id, r.file_name): r.rows_loaded for r in ledger}
    assert all(r.rows_before == r.rows_removed + r.rows_kept for r in audit)
    in_table = cleaning_jobs.cleaning_audit(spark, sf0001).first().rows_kept
    assert sum(r.rows_kept for r in audit) + in_table == feed_jobs.refreshed_clean_table(spark, sf0001).count()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_exports_against_feed(spark, tables, request):
    folder, output = request.getfixturevalue(tables), scratch_path(spark, "agreement")
    got = {(r.file_id, r.column_name): (r.compared_rows, r.differing_rows) for r in feed_jobs.export_feed_agreement(spark, folder, output).collect()}
    exported_at = {r.file_id: r.exported_at for r in spark.read.parquet(f"{folder}/feed_files.parquet").collect()}
    without = {r.file_id: r.missing_columns or [] for r in feed_jobs.feed_header_check(spark, folder).collect()}
    changes = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/purchase_updates.parquet").collect():
        changes[r.CustomerID].append(r)
    loaded = [r.file_id for r in feed_jobs.feed_incremental_load(spark, folder).where("status = 'loaded'").collect()]
    want, deleted = {(f, c): [0, 0] for f in loaded for c in S.PROFILE_COLUMNS}, 0
    for r in feed_jobs.loaded_feed_rows(spark, folder).collect():
        past = [c for c in changes.get(r.CustomerID, []) if c.changed_at <= exported_at[r.file_id]]
        if r.CustomerID in (None, S.GUEST) or not past:
            continue
        state = max(past, key=lambda c: (c.changed_at, c.update_id))
        if state.op == "delete":
            deleted += 1
            continue
        for c in S.PROFILE_COLUMNS:
            if c not in without[r.file_id]:
                want[r.file_id, c][0] += 1
                want[r.file_id, c][1] += repr(r[c]) != repr(state[c])
    assert got == {k: tuple(v) for k, v in want.items()}
    assert sum(compared for compared, _ in got.values()) > 0
    assert spark.read.parquet(f"{output}/deleted_customers").count() == deleted


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_estimated_scores(spark, tables, request):
    folder, output = request.getfixturevalue(tables), scratch_path(spark, "scores")
    table = spark.read.parquet(f"{folder}/customer_purchases.parquet")
    got = score_jobs.missing_score_estimation(spark, folder, output)
    assert counted(got.select("CustomerID", "SpendingScore").collect()) == counted(table.select("CustomerID", "SpendingScore").collect())
    least, greatest = table.where("SpendingScore != 0").agg(F.min("SpendingScore"), F.max("SpendingScore")).first()
    assert got.where(F.col("estimate").isNull() | ~F.col("estimate").between(least, greatest)).count() == 0
    errors = spark.read.parquet(f"{output}/errors").first()
    assert errors.estimate_error <= 0.8 * errors.median_error
    filled = spark.read.parquet(f"{output}/purchases")
    assert filled.count() == table.count() and filled.where("SpendingScore is null or SpendingScore = 0").count() == 0


def test_own_scores_do_not_matter(spark, sf0001):
    """A customer's estimate stays the same when the customer's own scores change."""
    table = spark.read.parquet(f"{sf0001}/customer_purchases.parquet").select(*S.PURCHASE_COLUMNS)
    someone = table.where("SpendingScore > 0 and CustomerID != 99999999").agg(F.min("CustomerID")).first()[0]
    other = table.withColumn("SpendingScore", F.when(F.col("CustomerID") == someone, 150).otherwise(F.col("SpendingScore")))
    own = lambda df: [r.estimate for r in score_jobs.cross_estimates(df).where(F.col("CustomerID") == someone).collect()]
    assert own(table) == pytest.approx(own(other), abs=1e-9)
