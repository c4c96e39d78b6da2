"""Events of the high-spender stream: late changes, repeats, restarts and batch boundaries."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablelens.session import scratch_path
from tablelens.streaming import changes, spenders

SCORE, AMOUNT = 50.0, 300.0


def high(r) -> bool:
    known = r.op != "delete" and r.SpendingScore is not None and r.PurchaseAmount is not None
    return known and r.SpendingScore >= SCORE and not r.PurchaseAmount < AMOUNT


def expected(rows):
    own, out = defaultdict(dict), set()
    for r in sorted(rows, key=lambda r: r.update_id):
        own[r.CustomerID][r.changed_at] = r
    for moments in own.values():
        was = False
        for at in sorted(moments):
            r = moments[at]
            if high(r) != was:
                was = not was
                out.add((r.update_id, r.CustomerID, at, "became" if was else "ceased"))
    return out


def drained(spark, slices):
    """The events after each slice; every slice is a new query on the same checkpoint."""
    root = scratch_path(spark, "spenders")
    for part in slices:
        part.write.mode("append").parquet(f"{root}/source")
        source = changes.read_update_stream(spark, f"{root}/source")
        query = spenders.start_spender_events(source, SCORE, AMOUNT, f"{root}/sink", f"{root}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
        rows = spenders.read_spender_events(spark, f"{root}/sink").collect()
        assert len({r.update_id for r in rows}) == len(rows)
        yield {tuple(r) for r in rows}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_any_arrival_order_gives_the_same_events(spark, tables, request):
    updates = spark.read.parquet(f"{request.getfixturevalue(tables)}/purchase_updates.parquet")
    want = expected(updates.collect())
    third = F.pmod(F.xxhash64("update_id"), F.lit(3))
    *_, mixed = drained(spark, [updates.where(third == i) for i in range(3)])
    assert want and mixed == want


def test_late_change_corrects_reported_events(spark):
    """Made-up changes: the third arrives last but happened between the other two."""
    columns = "1L CustomerID, 'upsert' op, timestamp'2024-05-09' received_at, 60 SpendingScore"
    change = lambda i, day, amount: spark.sql(f"select {i}L update_id, timestamp'2024-01-0{day}' changed_at, double('{amount}') PurchaseAmount, {columns}")
    kinds = lambda rows: sorted((r[0], r[3]) for r in rows)
    steps = drained(spark, [change(1, 1, "10"), change(2, 5, "NaN"), change(3, 3, "400"), change(3, 3, "400"), change(4, 3, "5")])
    assert [kinds(s) for s in steps] == [[], [(2, "became")], [(3, "became")], [(3, "became")], [(2, "became")]]


def test_customers_are_followed_without_a_python_call_for_each(spark, sf0001):
    """A call for each customer takes far longer than its few changes need."""
    root = scratch_path(spark, "spenders")
    spark.read.parquet(f"{sf0001}/purchase_updates.parquet").write.parquet(f"{root}/source")
    stream = spenders.spender_event_stream(changes.read_update_stream(spark, f"{root}/source"), SCORE, AMOUNT)
    assert "Pandas" not in stream._jdf.queryExecution().analyzed().toString()
