"""Physical plans: no Python on the hot path, pruned scans, pushed partition filters."""

import pytest

from eventmart.plans import jobs
from tests.test_reports import CASES

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", [(c[0], c[1]) for c in CASES], ids=[c[0] for c in CASES])
def test_reports_run_without_python(spark, tiny_dir, name, job):
    plan = _plan(job(spark, tiny_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_funnel_scan_reads_only_needed_fields(spark, tiny_dir):
    plan = _plan(jobs.conversion_funnel_job(spark, tiny_dir))
    schemas = [line for line in plan.splitlines() if "feed_lines" in line]
    assert schemas
    for line in schemas:
        # Sessions, outcomes and times play no part in the funnel, so they are never read.
        assert "SessionID" not in line and "Outcome" not in line and "Timestamp" not in line


def test_daily_users_per_instant(spark, tiny_dir):
    from pyspark.sql import functions as F

    from eventmart.operators import reports

    fact = jobs.fact_rows_of(spark, tiny_dir)
    per_instant = reports.daily_active_users(fact, n=5, grain="instant").collect()
    latest = fact.where(F.col("timestamp").isNotNull()).select("timestamp").distinct().orderBy(F.col("timestamp").desc()).limit(5)
    assert [r["date"] for r in per_instant] == [r["timestamp"] for r in latest.collect()]
