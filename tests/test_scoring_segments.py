"""The saved spending model scores in a new session without fitting; segments are tight."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from tablelens import schema as S
from tablelens.operators.features import FeaturePipeline, train_test_split
from tablelens.plans import feed_jobs, scoring_jobs, segment_jobs
from tablelens.plans.common import clean_purchases
from tablelens.session import scratch_path

NEW_SESSION = """
import sys
from pyspark.sql import SparkSession
import pyspark.ml.base
def no_fit(*args, **kwargs):
    raise AssertionError("fitted again")
pyspark.ml.base.Estimator.fit = no_fit
from tablelens.plans.scoring_jobs import score_rows
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
score_rows(spark.read.parquet(sys.argv[1]), sys.argv[2]).select("file_id", "line_no", "prediction", "probability").write.parquet(sys.argv[3])
"""


def test_saved_model_scores_in_a_new_session(spark, sf0001):
    model, exports, scored = [scratch_path(spark, n) for n in ("model", "exports", "scored")]
    scoring_jobs.train_spender_model(spark, sf0001, model)
    feed_jobs.loaded_feed_rows(spark, sf0001).write.parquet(exports)
    here = scoring_jobs.new_export_scoring(spark, sf0001, model).toPandas().set_index(["file_id", "line_no"]).sort_index()
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", NEW_SESSION, exports, model, scored], check=True, env={**os.environ, "PYTHONPATH": top}, timeout=200)
    there = spark.read.parquet(scored).toPandas().set_index(["file_id", "line_no"]).sort_index()
    assert here.index.is_unique and here[["prediction", "probability"]].equals(there)

    rows = spark.read.parquet(exports).toPandas().set_index(["file_id", "line_no"]).sort_index()
    missing = rows[S.CATEGORICAL_COLUMNS].isna().any(axis=1)
    for c in S.CRITICAL_COLUMNS:
        missing |= rows[c].isna() | (rows[c] == 0)
    assert (here.prediction.isna() == missing).all() and (here.probability.isna() == missing).all()
    ok = here[~missing]
    assert (ok.prediction == (ok.probability > 0.5)).all()
    median = clean_purchases(spark, sf0001).agg(F.percentile("SpendingScore", 0.5)).first()[0]
    known = rows[~missing & rows.SpendingScore.notna() & (rows.SpendingScore != 0)]
    truth = known.SpendingScore > median
    assert (ok.loc[known.index].prediction == truth).mean() > max(truth.mean(), 1 - truth.mean())


def test_codes_do_not_depend_on_other_columns(spark):
    """A row that lacks one category counts for the codes of the other."""
    df = spark.createDataFrame([("a", "x", 1), (None, "y", 0), (None, "y", None), ("b", "x", 4), ("b", None, 5), (None, "y", 6)], "g string, c string, n int")
    fitted = FeaturePipeline.fit(df, ["g", "c"], ["n", "g_indexed", "c_indexed"], {"n": 3.0})
    new = spark.createDataFrame([("b", "y", None), ("zz", "x", 7), (None, "x", 0)], df.schema)
    got = [[float(x) for x in r.features] for r in fitted.transform(new).collect()]
    assert got[:2] == [[3.0, 0.0, 0.0], [7.0, 2.0, 1.0]]
    assert np.isnan(got[2][1]) and got[2][0] == 3.0


def test_split_weights_are_shares(spark):
    train, test = train_test_split(spark.range(4000), (0.7, 0.7), key="id")
    assert 0.45 < train.count() / 4000 < 0.55 and train.count() + test.count() == 4000


def test_segments(spark, sf0001):
    output = scratch_path(spark, "segments")
    got = segment_jobs.customer_segments(spark, sf0001, output).toPandas()
    clean = clean_purchases(spark, sf0001)
    assert len(got) == clean.count() and set(got.segment) == set(range(5))
    values = got[segment_jobs.SEGMENT_COLUMNS].to_numpy(float)
    low, high = [np.quantile(values, q, axis=0, method="inverted_cdf") for q in (0.01, 0.99)]
    values = np.clip(values, low, high)
    values = (values - values.mean(0)) / values.std(0)
    means = np.stack([values[got.segment == k].mean(0) for k in range(5)])
    distance = ((values[:, None] - means[None]) ** 2).sum(-1)
    own = distance[np.arange(len(got)), got.segment]
    assert (distance.min(1) < own - 1e-9).mean() <= 0.03
    assert own.sum() <= 0.5 * (values**2).sum()
    assert got.groupby(segment_jobs.SEGMENT_COLUMNS).segment.nunique().max() == 1
    summary = {r.segment: r.row_count for r in spark.read.parquet(f"{output}/segment_summary").collect()}
    assert summary == got.segment.value_counts().to_dict()
