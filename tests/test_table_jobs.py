"""Spellings, group totals, the CSV copy and drift against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators.spellings import replaced_spellings, unify_spellings
from tablelens.plans import feed_jobs, table_jobs
from tablelens.plans.common import clean_from_raw
from tablelens.session import scratch_path
from tablelens.sources import tables
from tablelens.sources.tables import csv_scan, write_csv


def counted(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_one_spelling_for_each_group(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/customer_purchases.parquet").toPandas()
    got = table_jobs.unified_spellings(spark, sf0001)
    for c in S.CATEGORICAL_COLUMNS:
        counts, groups = Counter(v for v in raw[c] if v is not None), defaultdict(list)
        for v, n in counts.items():
            groups[re.sub(r"\s+", " ", v.lower().replace("&amp;", "&")).strip()].append((-n, v))
        expected = Counter()
        for members in groups.values():
            expected[min(members)[1]] += -sum(n for n, _ in members)
        assert Counter(r[0] for r in got.select(c).collect() if r[0] is not None) == expected
    again = replaced_spellings(got, S.CATEGORICAL_COLUMNS)
    assert again.isEmpty() and got.count() == len(raw)


def test_spellings_of_made_up_values(spark):
    values = ["Books"] * 3 + ["Books\t", "BOOKS", " books ", "A &amp; B", "a  & b", "Café", "Cafe", None, "", " "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    replaced = replaced_spellings(df, ["v"])
    got = [r.v for r in unify_spellings(df, ["v"], replaced).orderBy("i").collect()]
    assert got == ["Books"] * 6 + ["A &amp; B"] * 2 + ["Café", "Cafe", None, "", ""]
    assert {r.value: r.row_count for r in replaced.collect()} == {"Books\t": 1, "BOOKS": 1, " books ": 1, "a  & b": 1, " ": 1}


def test_levels_add_up(spark, sf0001):
    got = table_jobs.spend_by_category_gender(spark, sf0001).toPandas()
    rows = clean_from_raw(table_jobs.unified_spellings(spark, sf0001)).toPandas()
    for level, keys in {"both": ["PurchaseCategory", "Gender"], "category": ["PurchaseCategory"], "gender": ["Gender"], "all": []}.items():
        own = got[got.level == level]
        groups = rows.groupby(keys, dropna=False) if keys else [((), rows)]
        expected = {tuple(None if x != x else x for x in (k if isinstance(k, tuple) else (k,))): g for k, g in groups}
        assert len(own) == len(expected)
        for r in own.itertuples():
            g = expected[tuple(None if getattr(r, k) is None or getattr(r, k) != getattr(r, k) else getattr(r, k) for k in keys)]
            amounts = g.PurchaseAmount.dropna()
            assert (r.row_count, r.customers) == (len(g), g.CustomerID.nunique())
            assert (math.isnan(r.total_amount) and not len(amounts)) or r.total_amount == pytest.approx(amounts.sum())
            assert (math.isnan(r.mean_amount) and not len(amounts)) or r.mean_amount == pytest.approx(amounts.mean())


def test_csv_copy_of_the_table(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/customer_purchases.parquet").select(*S.PURCHASE_COLUMNS)
    got = table_jobs.csv_table_reload(spark, sf0001)
    assert [f.dataType for f in got.schema] == [t for _, t in S.PURCHASE_FIELDS]
    assert counted(got) == counted(raw)


def test_csv_keeps_odd_text(spark):
    """Made-up values that a careless CSV copy changes."""
    texts = [None, "", " ", " a ", '"', 'say "hi"', "a,b", "back\\slash", "\\", '\\"', "\\N", "one\ntwo", "\r\n", "\r", "é ", "007", "null", "NaN", "#", "'"]
    df = spark.createDataFrame([(t, 0.1 + 0.2, float("nan"), i) for i, t in enumerate(texts)], "t string, x double, y double, i int")
    path = scratch_path(spark, "odd-csv")
    marker = write_csv(df.coalesce(2), path)
    got = csv_scan(spark, path, null_value=marker, text_columns=["t"])
    assert dict(got.dtypes) == {"t": "string", "x": "double", "y": "double", "i": "int"}
    assert counted(got) == counted(df)
    assert counted(csv_scan(spark, path, df.schema, marker)) == counted(df)


def test_drift_equals_a_plain_sum(spark, sf0001):
    base = spark.read.parquet(f"{sf0001}/customer_purchases.parquet").toPandas()
    rows = feed_jobs.loaded_feed_rows(spark, sf0001).toPandas()
    report = table_jobs.export_drift_report(spark, sf0001).collect()
    loaded = feed_jobs.feed_incremental_load(spark, sf0001).where("status = 'loaded'").count()
    assert len(report) == loaded * len(table_jobs.DRIFT_COLUMNS)
    for r in report:
        column, own = np.sort(base[r.column_name].dropna().to_numpy(float)), rows[rows.file_id == r.file_id][r.column_name]
        values = own.dropna().to_numpy(float)
        assert r.value_count == len(values)
        assert r.missing_share == (pytest.approx(1 - len(values) / len(own)) if len(own) else None)
        if not len(values):
            assert r.drift is None
            continue
        edges = column[[-(-i * len(column) // 10) - 1 for i in range(1, 10)]]
        p, s = [np.maximum(np.bincount(np.searchsorted(edges, v, "left"), minlength=10) / len(v), 0.0001) for v in (column, values)]
        assert r.drift == pytest.approx(((s - p) * np.log(s / p)).sum(), abs=1e-9) and r.drift >= 0


def test_no_csv_file_grows_with_the_table(spark, sf0001, monkeypatch):
    monkeypatch.setattr(tables, "CSV_FILE_ROWS", 500)
    raw, path = spark.read.parquet(f"{sf0001}/customer_purchases.parquet"), scratch_path(spark, "small-files")
    loaded = csv_scan(spark, path, raw.schema, null_value=write_csv(raw, path))
    assert max(r["count"] for r in loaded.groupBy(F.input_file_name()).count().collect()) == 500
    assert counted(loaded) == counted(raw)
