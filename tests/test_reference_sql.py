"""Jobs with reference SQL give the same rows as DuckDB on the sf0.01 tables."""

import importlib

import pytest
from conftest import assert_same_rows

MODULES = ["cleaning_jobs", "profile_jobs", "stats_jobs", "model_jobs", "change_jobs", "distribution_jobs", "feed_jobs", "customer_jobs"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tablelens.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append((m, attr[:-4].lower(), attr))
    return out


@pytest.mark.parametrize("module,job,const", _cases())
def test_job_matches_reference_sql(spark, sf001, module, job, const):
    mod = importlib.import_module(f"tablelens.plans.{module}")
    assert_same_rows(getattr(mod, job)(spark, sf001), sf001, getattr(mod, const))


@pytest.mark.parametrize("module,job,const", _cases())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, module, job, const):
    """The small tables with NULLs, repeated rows and repeated keys."""
    mod = importlib.import_module(f"tablelens.plans.{module}")
    assert_same_rows(getattr(mod, job)(spark, odd), odd, getattr(mod, const))
