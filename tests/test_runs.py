"""Report requests and the monthly backfill against single-month runs of each report."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from ledgerlens.plans import runs
from ledgerlens.sources.billing import load_billing


@pytest.fixture(scope="module")
def billing(spark, data_root):
    return load_billing(spark, path=os.path.join(data_root, "sf0.01", "cost_lines.parquet"))


def _expected_status(dataset, table, month):
    name = re.compile(r"[A-Za-z0-9_]+")
    if not (dataset and table and name.fullmatch(dataset) and name.fullmatch(table)):
        return "bad_name"
    if month is not None and not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month):
        return "bad_month"
    if (dataset, table) != ("billing", "cost_lines"):
        return "not_found"
    return "ok"


def test_rerun_with_no_rows_replaces_the_stored_month(spark, scratch):
    from tests.edge_rows import CE, L0, billing_frame, row

    first = billing_frame(spark, [row(month, CE, "N1 Core", 500.0, "USD", 1.0, "hour", L0, []) for month in ("202401", "202402")])
    runs.store_backfill(first, scratch)
    assert runs.read_reports(spark, scratch)["compute_costs"].count() == 2
    # The first month again, now cheaper than the threshold: its stored rows must go.
    second = billing_frame(spark, [row("202401", CE, "N1 Core", 5.0, "USD", 1.0, "hour", L0, [])])
    runs.run_months(second, scratch, ["202401"])
    kept = runs.read_reports(spark, scratch)
    assert [r.invoice_month for r in kept["compute_costs"].collect()] == ["202402"]
    assert {r.invoice_month: r.total_cost for r in kept["cost_by_service"].collect()} == {"202401": 5.0, "202402": 500.0}
    assert runs.months_run(spark, scratch) == {"202401", "202402"} and runs.store_backfill(second, scratch) == []
