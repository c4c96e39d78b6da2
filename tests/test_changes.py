"""Change-feed merge on small feeds built here."""

import datetime as dt

from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators import changes

T0 = dt.datetime(2025, 1, 1)
UPD = ("update_id bigint, CustomerID bigint, op string, changed_at timestamp, received_at timestamp, "
       "Age int, Gender string, AnnualIncome int, SpendingScore int, PurchaseCategory string, "
       "TotalPurchases int, PurchaseAmount double, BloodPressure int")
TABLE = ("CustomerID bigint, Age int, Gender string, AnnualIncome int, SpendingScore int, "
         "PurchaseCategory string, TotalPurchases int, PurchaseAmount double, BloodPressure int")


def h(n):
    return T0 + dt.timedelta(hours=n)


def profile(age):
    return (age, "Male", 1000, 10, "Books", 1, 5.0, 80)


def make(spark):
    updates = [
        (1, 7, "upsert", h(1), h(2)) + profile(20),
        (2, 7, "upsert", h(3), h(3)) + profile(21),
        (2, 7, "upsert", h(3), h(3)) + profile(21),   # repeated delivery
        (3, 7, "upsert", h(2), h(50)) + profile(99),  # late and older: loses
        (4, 8, "delete", h(5), h(5)) + (None,) * 8,
        (5, 8, "upsert", h(4), h(90)) + profile(30),  # late older upsert cannot revive
        (6, 9, "upsert", h(6), h(6)) + profile(40),
        (7, 9, "upsert", h(6), h(6)) + profile(41),   # same changed_at: larger update_id wins
        (8, 10, "upsert", h(1), h(1)) + profile(50),  # new customer
    ]
    table = [(7,) + profile(1), (7,) + profile(1), (8,) + profile(2), (11,) + profile(3), (11,) + profile(3)]
    return spark.createDataFrame(updates, UPD), spark.createDataFrame(table, TABLE)


def test_latest_state(spark):
    upd, _ = make(spark)
    got = {r.CustomerID: (r.Age, r.update_id) for r in changes.latest_state(upd, S.PROFILE_COLUMNS).collect()}
    assert got == {7: (21, 2), 9: (41, 7), 10: (50, 8)}


def test_repeated_deliveries(spark):
    upd, _ = make(spark)
    rows = [(r.update_id, r.CustomerID, r.deliveries) for r in changes.repeated_deliveries(upd).collect()]
    assert rows == [(2, 7, 2)]


def test_merge_and_idempotence(spark):
    upd, table = make(spark)
    once = changes.upsert_merge(table, upd, S.PROFILE_COLUMNS)
    got = sorted((r.CustomerID, r.Age) for r in once.collect())
    assert got == [(7, 21), (9, 41), (10, 50), (11, 3), (11, 3)]
    twice = changes.upsert_merge(once, upd, S.PROFILE_COLUMNS)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_merge_with_a_hot_customer_matches_python(spark):
    import random

    rng = random.Random(9)
    table, updates = [], []
    for i in range(600):
        cid = 1 if i % 3 == 0 else 100 + i % 150  # customer 1 holds a third of the rows
        table.append((cid,) + profile(i % 80))
    uid = 0
    for i in range(900):
        cid = 1 if i % 3 == 0 else 100 + rng.randint(0, 300)
        uid += 1
        op = "delete" if rng.random() < 0.1 else "upsert"
        when = h(rng.randint(0, 200))
        prof = (None,) * 8 if op == "delete" else profile(rng.randint(0, 99))
        updates.append((uid, cid, op, when, when) + prof)
    upd, tab = spark.createDataFrame(updates, UPD), spark.createDataFrame(table, TABLE)
    got = [tuple(r) for r in changes.upsert_merge(tab, upd, S.PROFILE_COLUMNS).collect()]
    latest = {}
    for u in updates:
        key = (u[3], u[0])
        if u[1] not in latest or key > latest[u[1]][0]:
            latest[u[1]] = (key, u)
    want = [t for t in table if t[0] not in latest]
    want += [(c,) + u[5:] for c, (_, u) in latest.items() if u[2] != "delete"]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_merge_splits_a_hot_customer(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        upd, _ = make(spark)
        ages = F.pmod("id", F.lit(80)).cast("int")
        rows = spark.range(0, 40000, 1, 8).select(
            F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") + 100).alias("CustomerID"), ages.alias("Age"),
            F.lit("Male").alias("Gender"), F.lit(1000).alias("AnnualIncome"), F.lit(10).alias("SpendingScore"),
            F.lit("Books").alias("PurchaseCategory"), F.lit(1).alias("TotalPurchases"),
            F.rand(1).alias("PurchaseAmount"), F.lit(80).alias("BloodPressure"),
        )
        merged = changes.upsert_merge(rows, upd, S.PROFILE_COLUMNS)
        assert len(merged.collect()) == 40000 + 3
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
