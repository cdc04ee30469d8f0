"""Streaming ingest of export lines: batches in any order and restarts give the all-at-once result."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import exports
from ledgerlens.streaming import export_ingest, export_reports
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def records(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "export_records.parquet"))


def _land(records, folder, chunks, newest_first=False):
    """Write the lines as ``chunks`` Parquet files by delivery time, one append per chunk."""
    times = sorted({r.received_at for r in records.select("received_at").distinct().collect()})
    size = -(-len(times) // chunks)
    groups = [times[i : i + size] for i in range(0, len(times), size)]
    if newest_first:
        groups.reverse()
    for group in groups:
        records.where(F.col("received_at").isin(group)).coalesce(1).write.mode("append").parquet(folder)


def _check(spark, records, work):
    billing, quarantine = export_ingest.read_billing(spark, work), export_ingest.read_quarantine(spark, work)
    expected_billing = exports.ingest_export_records(records)
    assert_same_rows(billing.select(*expected_billing.columns).collect(), expected_billing.collect())
    expected_bad = exports.quarantine_export_records(records)
    assert_same_rows(quarantine.select(*expected_bad.columns).collect(), expected_bad.collect())
    assert billing.where(F.col("invoice_month") != F.col("invoice.month")).count() == 0


def test_stream_with_restart_equals_all_at_once(spark, records, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    early = records.where(F.col("received_at") < "2025-07-01")
    late = records.where(F.col("received_at") >= "2025-07-01")
    _land(early, landing, 3)
    export_ingest.start_export_ingest(spark, landing, work, max_files_per_trigger=1).awaitTermination()
    _land(late, landing, 3)
    export_ingest.start_export_ingest(spark, landing, work, max_files_per_trigger=1).awaitTermination()
    _check(spark, records, work)


def test_later_deliveries_win_whatever_the_arrival_order(spark, records, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    _land(records, landing, 4, newest_first=True)
    export_ingest.start_export_ingest(spark, landing, work, max_files_per_trigger=1).awaitTermination()
    _check(spark, records, work)


def test_replayed_batch_changes_nothing(spark, records, scratch):
    export_ingest.ingest_batch(records, 0, scratch)
    expected = [exports.ingest_export_records(records).count(), exports.quarantine_export_records(records).count()]
    for batch_id in (0, 1):
        export_ingest.ingest_batch(records, batch_id, scratch)
        assert [export_ingest.read_billing(spark, scratch).count(), export_ingest.read_quarantine(spark, scratch).count()] == expected


def test_some_months_are_read_as_the_whole_table_has_them(spark, records, scratch):
    for batch_id, late in enumerate((True, False)):
        export_ingest.ingest_batch(records.where((F.col("received_at") >= "2025-07-01") == late), batch_id, scratch)
    months = ["202503", "202507"]
    whole = export_ingest.read_billing(spark, scratch).where(F.col("invoice_month").isin(months))
    assert_same_rows(export_ingest.read_billing(spark, scratch, months).collect(), whole.collect())


def _made_up_line(cost, month="202501", sku="N1 Core"):
    """One made-up export record."""
    times = {name: f"2025-01-01T0{hour}:00:00Z" for hour, name in enumerate(("usage_start_time", "usage_end_time", "export_time"))}
    named = {"service": {"id": "s", "description": "Compute Engine"}, "sku": {"id": "k", "description": sku}, "invoice": {"month": month}}
    return json.dumps({"billing_account_id": "A", **named, **times, "cost": cost, "currency": "USD"})


def test_reports_follow_corrections(spark, scratch):
    """A later delivery makes one line cheaper, moves one to another month and breaks one; older state leaves no rows."""
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")

    def deliver(day, *lines):
        rows = [("f", place, datetime(2025, 1, day), line) for place, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, export_ingest.RECORD_DDL).coalesce(1).write.mode("append").parquet(landing)
        found = export_reports.run_export_reports(spark, landing, work)
        return {(r.invoice_month, r.report, r.cost_text) for r in found.where("report IN ('cost_by_service', 'compute_costs')").collect()}

    first = deliver(1, _made_up_line(150.0), _made_up_line(30.0, "202502"), _made_up_line(7.0, "202504"), "{broken")
    assert first == {("202501", "cost_by_service", "150 USD"), ("202501", "compute_costs", "150 USD"), ("202502", "cost_by_service", "30 USD"), ("202504", "cost_by_service", "7 USD")}
    second = deliver(2, _made_up_line(90.0), _made_up_line(30.0, "202503"), "{broken", _made_up_line(1.0))
    assert second == {("202501", "cost_by_service", "91 USD"), ("202503", "cost_by_service", "30 USD")}


def test_jsonl_files_and_a_redelivery(spark, scratch):
    # Made-up export files: a first delivery and a later corrected redelivery under another folder.
    def line(cost, sku="N1 Core"):
        return json.dumps(
            {
                "billing_account_id": "A",
                "service": {"id": "s", "description": "Compute Engine"},
                "sku": {"id": "k", "description": sku},
                "usage_start_time": "2025-01-01T00:00:00Z",
                "usage_end_time": "2025-01-01T01:00:00Z",
                "export_time": "2025-01-01T05:00:00Z",
                "cost": cost,
                "currency": "USD",
                "invoice": {"month": "202501"},
            }
        )

    landing = os.path.join(scratch, "landing")
    name = "billing-export/A/2025-01-01/chunk-000-00001.jsonl"
    first = os.path.join(landing, "d1", name)
    os.makedirs(os.path.dirname(first))
    with open(first, "w") as f:
        f.write("\n".join([line(1.0), line(2.0), '{"cut short'] ) + "\n")
    os.utime(first, (time.time() - 3600, time.time() - 3600))
    work = os.path.join(scratch, "work")
    export_ingest.start_export_ingest(spark, landing, work, jsonl=True).awaitTermination()
    second = os.path.join(landing, "d2", name)
    os.makedirs(os.path.dirname(second))
    with open(second, "w") as f:
        f.write("\n".join([line(1.0), line(2.5), line(3.0)]) + "\n")
    export_ingest.start_export_ingest(spark, landing, work, jsonl=True).awaitTermination()
    billing, quarantine = export_ingest.read_billing(spark, work), export_ingest.read_quarantine(spark, work)
    got = sorted((r.file_name, r.line_no, r.cost) for r in billing.collect())
    assert got == [(name, 1, 1.0), (name, 2, 2.5), (name, 3, 3.0)]
    assert quarantine.count() == 0


def test_line_merge_stream_with_restart_equals_all_at_once(spark, records, scratch):
    from ledgerlens.streaming import line_merge

    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "lines")
    _land(records.where(F.col("received_at") >= "2025-06-01"), landing, 2)
    line_merge.start_line_merge(spark, landing, work, max_files_per_trigger=1).awaitTermination()
    _land(records.where(F.col("received_at") < "2025-06-01"), landing, 2)
    line_merge.start_line_merge(spark, landing, work, max_files_per_trigger=1).awaitTermination()
    got = line_merge.read_line_table(spark, work)
    expected = exports.merge_export_redeliveries(records)
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_line_merge_reads_jsonl_redeliveries(spark, scratch):
    from ledgerlens.streaming import line_merge

    # Made-up export files: a delivery and a later redelivery of the same file under another folder.
    landing = os.path.join(scratch, "landing")
    name = "billing-export/A/2025-02-01/chunk-000-00002.jsonl"
    first = os.path.join(landing, "d1", name)
    os.makedirs(os.path.dirname(first))
    with open(first, "w") as f:
        f.write('{"a": 1}\n{"a": 2}\n')
    os.utime(first, (time.time() - 3600, time.time() - 3600))
    second = os.path.join(landing, "d2", name)
    os.makedirs(os.path.dirname(second))
    with open(second, "w") as f:
        f.write('{"a": 1}\n{"a": 3}\n')
    work = os.path.join(scratch, "lines")
    line_merge.start_line_merge(spark, landing, work, jsonl=True).awaitTermination()
    got = sorted((r.file_name, r.line_no, r.record, r.deliveries, r.changed) for r in line_merge.read_line_table(spark, work).collect())
    assert got == [(name, 1, '{"a": 1}', 2, False), (name, 2, '{"a": 3}', 2, True)]
