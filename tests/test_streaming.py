"""Streaming jobs: results equal the batch answer and survive a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators import changes
from tablelens.streaming import changes as SC
from test_changes import UPD, h, profile


def feed_rows():
    rows = []
    uid = 0
    for c in range(40):
        for k in range(3):
            uid += 1
            op = "delete" if (c % 7 == 0 and k == 2) else "upsert"
            changed = h(c + k * 5)
            late = dt.timedelta(hours=30) if (uid % 5 == 0) else dt.timedelta(minutes=5)
            prof = (None,) * 8 if op == "delete" else profile(c + k if uid % 4 else 0)
            rows.append((uid, 1000 + c, op, changed, changed + late) + prof)
    return rows + rows[:6]  # some repeated deliveries


def stage(spark, rows, folder, pieces):
    df = spark.createDataFrame(rows, UPD)
    ordered = sorted(rows, key=lambda r: r[4])
    size = len(ordered) // pieces + 1
    for i in range(0, len(ordered), size):
        spark.createDataFrame(ordered[i:i + size], UPD).coalesce(1).write.mode("append").parquet(folder)
    return df


def test_state_stream_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = feed_rows()
    ordered = sorted(rows, key=lambda r: r[4])
    half = len(ordered) // 2
    src = os.path.join(root, "src")
    stage(spark, ordered[:half], src, 3)
    q = SC.start_state_upsert(SC.read_update_stream(spark, src, 1), f"{root}/sink", f"{root}/ck")
    q.awaitTermination()
    stage(spark, ordered[half:], src, 3)
    q = SC.start_state_upsert(SC.read_update_stream(spark, src, 1), f"{root}/sink", f"{root}/ck")
    q.awaitTermination()
    got = SC.read_current_state(spark, f"{root}/sink")
    want = changes.latest_state(spark.createDataFrame(rows, UPD), S.PROFILE_COLUMNS)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_window_and_quality_streams(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = feed_rows()
    df = stage(spark, rows, f"{root}/src", 4)
    SC.start_update_windows(SC.read_update_stream(spark, f"{root}/src", 1), f"{root}/w", f"{root}/wck").awaitTermination()
    SC.start_quality_counts(SC.read_update_stream(spark, f"{root}/src", 2), f"{root}/q", f"{root}/qck").awaitTermination()
    d = df.dropDuplicates(["update_id"])
    windows = SC.read_update_windows(spark, f"{root}/w").collect()
    assert sum(r.upserts + r.deletes + r.late_dropped for r in windows) == d.count()
    late = d.where(F.col("received_at") > F.date_trunc("hour", "changed_at") + F.expr("INTERVAL 25 HOURS")).count()
    assert sum(r.late_dropped for r in windows) == late
    q = {r.column_name: r for r in SC.read_quality_counts(spark, f"{root}/q").collect()}
    ups = d.where("op = 'upsert'")
    assert q["Age"].rows_seen == ups.count()
    assert q["Age"].zero_count == ups.where("Age = 0").count()
    assert q["Gender"].zero_count is None


def test_final_windows_emitted_once_and_final(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = feed_rows()
    df = stage(spark, rows, f"{root}/src", 6)
    SC.start_final_windows(SC.read_update_stream(spark, f"{root}/src", 1), f"{root}/f", f"{root}/fck").awaitTermination()
    SC.start_update_windows(SC.read_update_stream(spark, f"{root}/src", 1), f"{root}/w", f"{root}/wck").awaitTermination()
    final = SC.read_final_windows(spark, f"{root}/f").collect()
    assert len(final) == len({r.window_start for r in final})  # each window once
    full = {r.window_start: (r.upserts, r.deletes) for r in SC.read_update_windows(spark, f"{root}/w").collect()}
    assert final, "some windows close before the feed ends"
    for r in final:
        assert (r.upserts, r.deletes) == full[r.window_start]
    last_arrival = df.agg(F.max("received_at")).first()[0]
    assert all(r.window_end <= last_arrival for r in final)


def test_feed_stream_restart_equals_batch(spark, sf0001):
    from tablelens.sources import feed
    from tablelens.streaming import feed as SF

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{sf0001}/purchase_feed_lines.parquet")
    ids = sorted(r.file_id for r in lines.select("file_id").distinct().collect())
    src = f"{root}/src"
    for fid in ids[: len(ids) // 2]:
        lines.where(F.col("file_id") == fid).coalesce(1).write.mode("append").parquet(src)
    SF.start_feed_ingest(SF.read_line_stream(spark, src, 1), f"{root}/rows", f"{root}/rej", f"{root}/ck").awaitTermination()
    for fid in ids[len(ids) // 2:]:
        lines.where(F.col("file_id") == fid).coalesce(1).write.mode("append").parquet(src)
    SF.start_feed_ingest(SF.read_line_stream(spark, src, 1), f"{root}/rows", f"{root}/rej", f"{root}/ck").awaitTermination()
    got = SF.read_ingested(spark, f"{root}/rows")
    want = feed.accepted_rows(feed.judged_lines(lines))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_quality_stream_restart_equals_one_run(spark):
    rows = feed_rows()
    ordered = sorted(rows, key=lambda r: r[4])
    results = []
    for pieces in ((ordered,), (ordered[:70], ordered[70:])):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for part in pieces:
            stage(spark, part, f"{root}/src", 2)
            SC.start_quality_counts(SC.read_update_stream(spark, f"{root}/src", 1), f"{root}/q", f"{root}/ck").awaitTermination()
        results.append(sorted(SC.read_quality_counts(spark, f"{root}/q").collect()))
    assert results[0] == results[1]
