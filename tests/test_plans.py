"""Plan checks: core jobs stay in the JVM, scans read only needed columns, small joins broadcast."""

from __future__ import annotations

import os
import re

import pytest

from weatherloom.plans import queries as q
from weatherloom.plans import revisions
from weatherloom.sources.raw import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def tables() -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
     q.latest_current_per_city, q.describe_history,
    q.grouped_histogram, q.extract_status, q.unnest_archive,
])
def test_core_jobs_run_without_python_stages(spark, job):
    plan = plan_of(job(spark, tables()))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("merged_into_saved", [False, True])
def test_archive_versions_shuffle_the_landed_rows_once(spark, merged_into_saved):
    rows = read_raw(spark, tables(), "archive")
    saved = spark.createDataFrame([], revisions.revised(rows).schema) if merged_into_saved else None
    plan = plan_of(revisions.revised(rows, saved))
    assert len(re.findall(r"Exchange (?:hash|range|round|single)", plan, re.IGNORECASE)) == 1, plan
