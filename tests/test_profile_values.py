"""Schema listing, numeric columns, correlations and feature order on a small made-up table."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tablelens.operators import features, profiling, stats
from tablelens.plans import model_jobs


def test_schema_and_numeric_columns(spark):
    df = spark.sql("select 1L as id, 2 as n, 'x' as name, 1.5D as amount, cast(2 as decimal(9, 2)) as price, date'2020-01-01' as day, true as flag")
    assert [tuple(r) for r in profiling.schema_profile(df).orderBy("position").collect()] == [
        (1, "id", "BIGINT"), (2, "n", "INT"), (3, "name", "STRING"), (4, "amount", "DOUBLE"),
        (5, "price", "DECIMAL(9,2)"), (6, "day", "DATE"), (7, "flag", "BOOLEAN"),
    ]
    assert profiling.numeric_columns(df) == ["id", "n", "amount", "price"]


def test_correlations_equal_numpy(spark):
    """Each pair uses the rows in which both columns have a number."""
    rng = np.random.default_rng(4)
    x = rng.normal(1000, 3, 200)
    columns = {"x": x, "y": 2 * x + rng.normal(0, 5, 200), "z": rng.normal(0, 1, 200), "same": np.full(200, 7.0)}
    columns["y"][::7], columns["z"][::5] = np.nan, np.nan
    rows = [tuple(None if np.isnan(v) and i % 2 else float(v) for v in row) for i, row in enumerate(zip(*columns.values()))]
    df = spark.createDataFrame(rows, "x double, y double, z double, same double").repartition(3)
    got = {(r.x, r.y): (r.r, r.n_pairs) for r in stats.corr_matrix(df, list(columns)).collect()}
    assert set(got) == set(product(columns, repeat=2))
    for (a, b), (r, n) in got.items():
        both = ~np.isnan(columns[a]) & ~np.isnan(columns[b])
        assert n == both.sum()
        if "same" in (a, b):
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(columns[a][both], columns[b][both])[0, 1], abs=1e-9)


def test_feature_order():
    assert features.select_features(["id", "kind", "b", "a", "label"], ["kind"], ["id", "label"]) == ["b", "a", "kind_indexed"]


def test_feature_order_of_the_models(spark, sf0001):
    got: dict[str, list[str]] = {}
    for r in model_jobs.feature_column_order(spark, sf0001).orderBy("model", "position").collect():
        got.setdefault(r.model, []).append(r.feature)
        assert r.position == len(got[r.model])
    columns = spark.read.parquet(f"{sf0001}/customer_purchases.parquet").columns
    for model in ("tree", "logistic"):
        plain = [f for f in got[model] if not f.endswith("_indexed")]
        assert plain == [c for c in columns if c in plain]
        assert got[model] == [*plain, "Gender_indexed", "PurchaseCategory_indexed"]
    assert got["ridge"] == model_jobs.RIDGE_FEATURES
