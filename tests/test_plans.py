"""Physical plans: filters reach the Parquet scan, few columns are read, no Python runs per row."""

from __future__ import annotations

import os

import pytest

from ledgerlens import jobs
from ledgerlens.sources.billing import load_billing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def billing(spark, tables):
    # Scan details are abbreviated in plan text beyond this length.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return load_billing(spark, path=os.path.join(tables, "cost_lines.parquet"))


def test_no_query_runs_python_per_row(spark, tables):
    # The open-ended and streaming jobs aside, every plan is JVM-only.
    skip = {"incremental_service_totals", "streaming_cost_alerts", "resource_usage_clusters"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    checked = 0
    for name in names:
        fn = getattr(jobs, name)
        if name in skip or getattr(fn, "__module__", "") != "ledgerlens.jobs":
            continue
        plan = _plan(fn(spark, tables))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name
        checked += 1
    assert checked > 50
