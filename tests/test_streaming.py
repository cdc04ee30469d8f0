"""Streaming totals and alerts: several batches, a restart midway, and a brute-force check."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.billing import labels_json
from ledgerlens.sources.billing import load_billing
from ledgerlens.streaming import cost_alerts, service_totals
from ledgerlens.streaming.updates import write_batch
from tests.compare import assert_same_rows


def _land_in_export_order(billing, folder, chunks):
    """Write the table as ``chunks`` files, one append per export-time range, oldest first."""
    bounds = billing.select(F.percentile_approx(F.unix_micros("export_time"), [i / chunks for i in range(1, chunks)], 10000)).first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = billing
        if lo is not None:
            part = part.where(F.unix_micros("export_time") > lo)
        if hi is not None:
            part = part.where(F.unix_micros("export_time") <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def odd_billing(spark, data_root):
    return load_billing(spark, path=os.path.join(data_root, "odd", "cost_lines.parquet"))


def test_service_totals_survive_a_restart(spark, odd_billing, scratch):
    src = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "totals")
    first, second = odd_billing.randomSplit([0.5, 0.5], seed=7)
    _land_in_export_order(first, src, 2)
    service_totals.run_service_totals(spark, src, work, max_files_per_trigger=1)
    _land_in_export_order(second, src, 2)
    got = service_totals.run_service_totals(spark, src, work, max_files_per_trigger=1)
    expected = service_totals.service_totals_view(service_totals.service_totals_state(odd_billing))
    assert_same_rows(got.collect(), expected.collect())


def _brute_force_alerts(rows, threshold=Decimal(100)):
    by_resource = defaultdict(lambda: defaultdict(Decimal))
    for r in rows:
        key = (r.invoice_month, r.service, r.sku, r.labels, r.currency)
        by_resource[key][r.export_time] += Decimal(repr(r.cost)) if r.cost is not None else Decimal(0)
    out = []
    for key, per_time in by_resource.items():
        total = Decimal(0)
        for t in sorted(per_time):
            total += per_time[t]
            if total > threshold:
                cents = total.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
                out.append((*key, t, float(cents)))
                break
    return out


def test_alerts_match_brute_force(odd_billing):
    flat = odd_billing.select(
        F.col("invoice.month").alias("invoice_month"),
        F.col("service.description").alias("service"),
        F.col("sku.description").alias("sku"),
        labels_json(F.when(F.size("labels") > 0, F.col("labels"))).alias("labels"),
        "currency",
        "export_time",
        "cost",
    ).collect()
    expected = _brute_force_alerts(flat)
    assert_same_rows(cost_alerts.cost_alerts(odd_billing).collect(), expected)


def test_alert_stream_matches_batch_across_batches_and_restart(spark, odd_billing, scratch):
    src = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "alerts")
    months = odd_billing.where(F.col("invoice.month").isin("202503", "202504"))
    early = months.where(F.col("export_time") < "2025-04-10")
    late = months.where(F.col("export_time") >= "2025-04-10")
    _land_in_export_order(early, src, 2)
    cost_alerts.run_cost_alerts(spark, src, work, max_files_per_trigger=1)
    _land_in_export_order(late, src, 2)
    got = cost_alerts.run_cost_alerts(spark, src, work, max_files_per_trigger=1)
    assert_same_rows(got.collect(), cost_alerts.cost_alerts(months).collect())


def test_late_files_take_their_place_in_time(spark, scratch):
    """Two quiet batches, the second exported earlier than the first, cross the threshold only together."""
    from tests.edge_rows import CE, L0, billing_frame, row

    def land(cost, day):
        rows = billing_frame(spark, [row("202501", CE, "N1 Core", cost, "USD", 1.0, "hour", L0, [])])
        rows.withColumn("export_time", F.lit(f"2025-01-{day} 00:00:00").cast("timestamp")).write.mode("append").parquet(os.path.join(scratch, "landing"))

    for cost, day, alerts in ((60.0, 10, 0), (50.0, "05", 1), (500.0, "01", 1)):
        land(cost, day)
        got = cost_alerts.run_cost_alerts(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "work")).collect()
        assert len(got) == alerts
    assert (str(got[0].alert_time), got[0].total_at_alert) == ("2025-01-10 00:00:00", 110.0)


def test_alerts_need_one_shuffle_of_all_costs(spark, bill, scratch, monkeypatch, capsys):
    """In the first batch, and beside the resources of a later one, which are joined without a broadcast here."""
    written = []
    monkeypatch.setattr(cost_alerts, "write_batch", lambda rows, *where: (written.append(rows), write_batch(rows, *where)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for batch, joined in ((0, 0), (1, 2)):
            cost_alerts.alert_batch(bill({"cost": 60.0}, {"cost": 30.0}), batch, scratch)
            written[-1].explain()
            assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1 + joined
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [row.total_at_alert for row in cost_alerts.read_alerts(spark, scratch).collect()] == [180.0]


def test_odd_resources_alert_once_across_batches(spark, bill, scratch):
    """Missing texts, a malformed month and a NULL cost; rows exported at one time enter together, and a repeated row counts again."""
    odd = {"invoice": (None,), "service": (None, None), "sku": ("k", None), "labels": None, "cost": 60.0}
    first = bill(odd, {**odd, "cost": None}, {"invoice": ("2025-6",), "cost": 70.0}, {"invoice": ("2025-6",), "cost": 70.0})
    for batch, rows in enumerate((first, bill(odd, odd), first)):
        cost_alerts.alert_batch(rows, batch, scratch)
    alerts = cost_alerts.read_alerts(spark, scratch).collect()
    assert {(r.invoice_month, r.service, r.sku, r.labels, r.total_at_alert) for r in alerts} == {(None, None, None, "[]", 180.0), ("2025-6", "Compute Engine", "Core", "[]", 140.0)}
    assert len(alerts) == 2
