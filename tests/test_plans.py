"""Physical plans: one scan per census, filters at the scan, no Python UDFs."""

import pytest

from tablelens import schema as S
from tablelens.operators import cleaning, profiling
from tablelens.plans import change_jobs, cleaning_jobs, feed_jobs, profile_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(f"{sf001}/customer_purchases.parquet")


@pytest.mark.parametrize("make", [
    lambda raw: profiling.null_counts(raw),
    lambda raw: profiling.zero_counts(raw, S.ZERO_CENSUS_COLUMNS),
    lambda raw: cleaning.invalid_counts(raw, S.CRITICAL_COLUMNS),
    lambda raw: cleaning.cleaning_audit(raw, S.CRITICAL_COLUMNS),
    lambda raw: profiling.describe(raw),
    lambda raw: profiling.quality_profile(raw, S.ZERO_CENSUS_COLUMNS),
])
def test_census_reads_table_once(raw, make):
    plan = plan_of(make(raw))
    assert plan.count("FileScan") == 1


def test_clean_filter_reaches_scan(spark, sf001):
    plan = plan_of(cleaning_jobs.invalid_row_removal(spark, sf001))
    assert "PushedFilters: [IsNotNull(Age), Not(EqualTo(Age,0))" in plan


@pytest.mark.parametrize("job", [
    cleaning_jobs.invalid_row_removal, profile_jobs.category_value_counts, profile_jobs.raw_correlation_matrix,
    feed_jobs.feed_csv_ingest, change_jobs.customer_upsert_merge, change_jobs.latest_customer_state,
])
def test_no_python_udfs(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_projection_is_pruned_at_scan(spark, sf001):
    plan = plan_of(change_jobs.latest_customer_state(spark, sf001))
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
