"""CSV feed parsing on export lines built here (made up for the test)."""

import csv

import pytest
from pyspark.sql import functions as F

from tablelens.sources import feed

HEADER = "CustomerID,Age,Gender,AnnualIncome,SpendingScore,PurchaseCategory,TotalPurchases,PurchaseAmount,BloodPressure"
FILES = {
    1: [HEADER, "10,30,Male,40000,50,Books,3,12.5,80", '11,31,Female,"52,000",40,Toys,2,1e2,', "",
        "# comment", "12,32,Male,41000,41,\"Garden, Patio\",4,NaN,90", "13,33,Male,41000,41,Books,4.0,1.5,90",
        "14,34,Male", " 15 ,35,Male,42000,42,Books\t,5,-3.25,91\r"],
    2: ["﻿AnnualIncome, CustomerID ,Gender,Age,PurchaseCategory,TotalPurchases,PurchaseAmount,SpendingScore",
        "40000,20,Female,44,Books,1,10,9", "x,21,Female,44,Books,1,10,9"],
    3: ["CustomerID,Gender,AnnualIncome,SpendingScore,PurchaseCategory,TotalPurchases,PurchaseAmount",
        "30,Male,1,2,Books,3,4.0"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(fid, i + 1, text) for fid, ls in FILES.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def test_split_matches_python_csv(spark):
    samples = ['a,b,c', '', ',', 'a,"b,c",d', '"say ""hi""",x', '"",1', 'a,,', '"x,y"', 'plain text']
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r.f for r in df.select(feed.split_fields(F.col("t")).alias("f")).collect()]
    want = [next(csv.reader([s])) if s else [""] for s in samples]
    assert got == want


def test_headers(lines):
    h = {r.file_id: r for r in feed.parse_headers(lines).collect()}
    assert h[1].header_ok and h[1].canonical_order and not h[1].has_bom
    assert h[2].has_bom and h[2].header_ok and not h[2].canonical_order
    assert h[2].missing_columns == ["BloodPressure"]
    assert not h[3].header_ok and h[3].missing_columns == ["Age", "BloodPressure"]


def test_verdicts_and_types(lines):
    j = {(r.file_id, r.line_no): r for r in feed.judged_lines(lines).collect()}
    assert j[(1, 2)].status == "accepted" and j[(1, 2)].PurchaseAmount == 12.5
    assert j[(1, 3)].reason == "bad_value"
    assert j[(1, 4)].status == "skipped" and j[(1, 5)].status == "skipped"
    nan_row = j[(1, 6)]
    assert nan_row.status == "accepted" and nan_row.PurchaseCategory == "Garden, Patio"
    assert nan_row.PurchaseAmount != nan_row.PurchaseAmount
    assert j[(1, 7)].reason == "bad_value"
    assert j[(1, 8)].reason == "field_count"
    padded = j[(1, 9)]
    assert padded.status == "accepted" and padded.CustomerID == 15 and padded.PurchaseCategory == "Books\t"
    assert padded.BloodPressure == 91
    assert j[(2, 2)].status == "accepted" and j[(2, 2)].CustomerID == 20 and j[(2, 2)].BloodPressure is None
    assert j[(2, 2)].AnnualIncome == 40000 and j[(2, 2)].SpendingScore == 9
    assert j[(2, 3)].reason == "bad_value"
    assert j[(3, 2)].reason == "bad_header"
    accepted = feed.accepted_rows(feed.judged_lines(lines)).count()
    rejected = feed.rejected_lines(feed.judged_lines(lines)).count()
    skipped = sum(1 for r in j.values() if r.status == "skipped")
    assert accepted + rejected + skipped == sum(len(v) - 1 for v in FILES.values())


def test_type_inference(spark, lines):
    files = spark.createDataFrame([(1,), (2,), (3,)], "file_id bigint")
    t = {(r.file_id, r.column_name): r.inferred_type for r in feed.infer_types(lines, files).collect()}
    assert t[(1, "Age")] == "INT" and t[(1, "CustomerID")] == "STRING"
    assert t[(1, "AnnualIncome")] == "STRING" and t[(1, "PurchaseAmount")] == "DOUBLE"
    assert t[(1, "TotalPurchases")] == "DOUBLE"
    assert t[(2, "AnnualIncome")] == "STRING"


def test_incremental_load_resumes_without_repeats(spark, sf001):
    import tempfile

    from tablelens.sources import incremental

    files = spark.read.parquet(f"{sf001}/feed_files.parquet")
    lines = spark.read.parquet(f"{sf001}/purchase_feed_lines.parquet")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    middle = files.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    cut = spark.sql(f"SELECT timestamp_micros({middle}) AS t").first().t
    incremental.load_new_files(spark, files, lines, target, arrived_until=cut)
    incremental.load_new_files(spark, files, lines, target)
    incremental.load_new_files(spark, files, lines, target)  # nothing new: no repeats
    ledger = incremental.read_ledger(spark, target).drop("batch")
    plan = feed.load_plan(files, feed.judged_lines(lines, files), lines)
    assert sorted(ledger.collect()) == sorted(plan.select(*ledger.columns).collect())
    rows = incremental.read_loaded_rows(spark, target)
    loaded = plan.where("status = 'loaded'").select("file_id")
    want = feed.accepted_rows(feed.judged_lines(lines, files)).join(loaded, "file_id", "left_semi")
    assert rows.count() == want.count()
    assert rows.select(*want.columns).exceptAll(want).count() == 0


def _brute_force_feed(lines_rows):
    """The ingest rules written directly in Python over collected lines."""
    import re

    from tablelens import schema as S

    int_ok = re.compile(r"[+-]?[0-9]+")
    dec_ok = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    bounds = {"bigint": 2**63, "int": 2**31}
    kinds = {"CustomerID": "bigint", "PurchaseAmount": "double", "Gender": "text", "PurchaseCategory": "text"}
    files = {}
    for fid, no, line in lines_rows:
        files.setdefault(fid, {})[no] = line
    accepted, rejected = {}, {}
    for fid, ls in files.items():
        head = ls[1][:-1] if ls[1].endswith("\r") else ls[1]
        names = [n.strip() for n in head.lstrip("﻿").split(",")] if head.startswith("﻿") else \
            [n.strip() for n in head.split(",")]
        lower = [n.lower() for n in names]
        pos = {c: (lower.index(c.lower()) if c.lower() in lower else None) for c in S.PURCHASE_COLUMNS}
        ok_header = all(pos[c] is not None for c in S.PURCHASE_COLUMNS if c != "BloodPressure")
        for no, line in ls.items():
            if no == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "" or text.startswith("#"):
                continue
            if not ok_header:
                rejected[(fid, no)] = "bad_header"
                continue
            fields = next(csv.reader([text])) if text else [""]
            if len(fields) != len(names):
                rejected[(fid, no)] = "field_count"
                continue
            row, good = {}, True
            for c in S.PURCHASE_COLUMNS:
                raw = fields[pos[c]] if pos[c] is not None else None
                kind = kinds.get(c, "int")
                if kind == "text":
                    row[c] = raw if raw not in (None, "") else None
                    continue
                tok = raw.strip(" ") if raw is not None else ""
                if tok == "":
                    row[c] = None
                elif kind == "double":
                    if tok == "NaN":
                        row[c] = "NaN"
                    elif dec_ok.fullmatch(tok):
                        row[c] = float(tok)
                    else:
                        good = False
                elif int_ok.fullmatch(tok) and -bounds[kind] <= int(tok) < bounds[kind]:
                    row[c] = int(tok)
                else:
                    good = False
            if good:
                accepted[(fid, no)] = tuple(row[c] for c in S.PURCHASE_COLUMNS)
            else:
                rejected[(fid, no)] = "bad_value"
    return accepted, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_ingest_matches_brute_force(spark, scale):
    import math
    import os

    from conftest import data_dir

    from tablelens.plans import feed_jobs

    sf001 = os.path.join(data_dir(), scale)

    lines = spark.read.parquet(f"{sf001}/purchase_feed_lines.parquet").collect()
    want_acc, want_rej = _brute_force_feed([(r.file_id, r.line_no, r.line) for r in lines])
    got_acc = {}
    for r in feed_jobs.feed_csv_ingest(spark, sf001).collect():
        vals = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r[2:])
        got_acc[(r.file_id, r.line_no)] = vals
    got_rej = {(r.file_id, r.line_no): r.reason for r in feed_jobs.feed_rejected_lines(spark, sf001).collect()}
    assert got_rej == want_rej
    assert got_acc.keys() == want_acc.keys()
    assert got_acc == want_acc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_type_inference_matches_brute_force(spark, scale):
    import os
    import re

    from conftest import data_dir

    from tablelens.plans import feed_jobs

    folder = os.path.join(data_dir(), scale)
    lines = spark.read.parquet(f"{folder}/purchase_feed_lines.parquet").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_id, {})[r.line_no] = r.line
    want = {}
    for fid, ls in files.items():
        head = ls[1][:-1] if ls[1].endswith("\r") else ls[1]
        names = [n.strip() for n in (head[1:] if head.startswith("﻿") else head).split(",")]
        cols = [[] for _ in names]
        for no, line in ls.items():
            if no == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            fields = next(csv.reader([text])) if text else [""]
            if len(fields) == len(names):
                for i, f in enumerate(fields):
                    if f != "":
                        cols[i].append(f)
        for i, (name, vals) in enumerate(zip(names, cols)):
            ints = [v for v in vals if re.fullmatch(r"[+-]?[0-9]+", v)]
            if vals and len(ints) == len(vals) and all(-2**31 <= int(v) < 2**31 for v in vals):
                t = "INT"
            elif vals and len(ints) == len(vals) and all(-2**63 <= int(v) < 2**63 for v in vals):
                t = "BIGINT"
            elif vals and all(v == "NaN" or re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
                              for v in vals):
                t = "DOUBLE"
            else:
                t = "STRING"
            want[(fid, i + 1)] = (name, t)
    got = {(r.file_id, r.position): (r.column_name, r.inferred_type)
           for r in feed_jobs.csv_type_inference(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("bits", [32, 64])
def test_integer_range_pattern_matches_bounds(bits):
    import random
    import re

    pattern = re.compile("^" + feed.integer_range_pattern(bits) + "$")
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    rng = random.Random(bits)
    samples = [str(v) for v in (lo, hi, lo - 1, hi + 1, 0, -1, 1, 10 ** (len(str(hi)) - 1))]
    samples += ["+" + str(hi), "+" + str(hi + 1), "000" + str(hi), "-000" + str(-lo), "-000" + str(-lo + 1),
                "", "+", "-", "1.0", "+-1", "--1", " 1"]
    for _ in range(20000):
        v = rng.randint(3 * lo, 3 * hi) if rng.random() < 0.5 else rng.randint(-10**6, 10**6)
        samples.append(("+" if v >= 0 and rng.random() < 0.1 else "") + str(v))
    for s in samples:
        expected = bool(re.fullmatch(r"[+-]?[0-9]+", s)) and lo <= int(s) <= hi
        assert bool(pattern.match(s)) == expected, s


def test_incremental_load_recovers_from_uncommitted_batch(spark, sf0001):
    import tempfile

    from tablelens.sources import incremental

    files = spark.read.parquet(f"{sf0001}/feed_files.parquet")
    lines = spark.read.parquet(f"{sf0001}/purchase_feed_lines.parquet")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = files.orderBy("arrived_at", "file_id").first()
    incremental.load_new_files(spark, files, lines, target, arrived_until=first.arrived_at)
    # A run that stopped halfway through its ledger: batch 1 holds rows and a
    # ledger entry of a file, but is not committed.
    committed = incremental.read_loaded_rows(spark, target)
    committed.write.mode("overwrite").parquet(f"{target}/rows/batch=1/run=stopped")
    other = files.where(F.col("file_id") != first.file_id).orderBy("arrived_at", "file_id").limit(1)
    part = other.selectExpr("file_id", "file_name", "'loaded' AS status", "0L AS rows_loaded", "0L AS rows_rejected", "true AS declared_match")
    part.write.parquet(f"{target}/ledger/batch=1/run=stopped")
    assert incremental.read_ledger(spark, target).where("batch = 1").isEmpty()
    assert incremental.read_loaded_rows(spark, target).count() == committed.count()
    incremental.load_new_files(spark, files, lines, target)
    rows = incremental.read_loaded_rows(spark, target)
    assert rows.count() == rows.dropDuplicates(["file_id", "line_no"]).count()
    plan = feed.load_plan(files, feed.judged_lines(lines, files), lines)
    loaded = plan.where("status = 'loaded'").select("file_id")
    want = feed.accepted_rows(feed.judged_lines(lines, files)).join(loaded, "file_id", "left_semi")
    assert rows.count() == want.count()


def test_long_quoted_fields(spark):
    """Made-up fields of 100,000 characters and of 20,000 doubled quotes stay whole."""
    from tablelens.sources.feed import FIELD_PATTERN

    long = ['"' + "x," * 50_000 + '"', '"' + '""' * 20_000 + '"']
    df = spark.createDataFrame([(f",a,{f},b",) for f in long], "line string")
    found = df.select(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), F.lit(1)).alias("f")).collect()
    assert [r.f for r in found] == [["a", f, "b"] for f in long]


def test_malformed_quotes_stay_as_written(spark):
    """Made-up lines: text after a closing quote runs to the next comma, a quote that is never
    closed to the end of the line."""
    lines = {
        '"a,b"x,c': ['"a,b"x', "c"], '"ab,c': ['"ab,c'], 'a,"b ""c"",d",e': ["a", 'b "c",d', "e"], '"ab"x",y': ['"ab"x"', "y"],
        'a"b",c': ['a"b"', "c"], '"",""': ["", ""], '1,"open ""x"", 2': ["1", '"open ""x"", 2'], '"': ['"'], '"a""': ['"a""'],
    }
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.fields for r in df.select("line", feed.split_fields(F.col("line")).alias("fields")).collect()}
    assert got == lines
