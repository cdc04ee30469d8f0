"""Results that involve days, hours and months do not depend on the session time zone."""

from __future__ import annotations

import os

import pytest

from ledgerlens import jobs
from tests.compare import assert_same_rows

TIME_BASED = [
    "daily_cost_by_service",
    "month_to_date_cost",
    "late_cost_by_month",
    "invoice_vs_usage_month",
    "cost_by_service_as_of",
    "export_delay_profile",
    "ingest_export_records",
    "quarantine_export_records",
    "daily_cost_anomalies",
]


@pytest.mark.parametrize("name", TIME_BASED)
def test_same_answer_in_another_session_time_zone(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    job = getattr(jobs, name)
    utc = job(spark, tables).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = job(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(elsewhere, utc)
