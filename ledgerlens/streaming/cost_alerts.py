"""Alert once when a resource's running cost in a month first exceeds a threshold.

A resource is (invoice month, service, SKU, exact label list, currency). Its
running total at time t is the exact sum of the cost of its rows exported at
or before t (credits ignored). The alert carries the first export time at
which the total exceeds the threshold and the total at that moment; a later
fall below the threshold neither withdraws nor repeats it.

As a stream, each micro-batch adds what every resource cost per export time to
an append-only table, and looks at the resources it touched that have not
alerted yet. Rows that arrive late thus take their place in time: an alert not
yet raised is the same as over the whole table at once. A micro-batch that runs
again sees what it saw before, so an alert is raised once, also across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.billing import invoice_month, is_valid_month, label_set, labels_json
from ledgerlens.functions.money import as_money, cents, to_double
from ledgerlens.operators.running import first_crossing
from ledgerlens.streaming.source import billing_stream
from ledgerlens.streaming.updates import read_batches, start, write_batch

KEYS = ["invoice_month", "service", "sku", "label_set", "currency"]
DEFAULT_THRESHOLD = 100

_STORED_DDL = (
    "invoice_month STRING, service STRING, sku STRING, label_set ARRAY<STRUCT<key: STRING, value: STRING>>, "
    "currency STRING, crossed_at TIMESTAMP, total_at_crossing DECIMAL(38,15)"
)


def resource_rows(billing: DataFrame) -> DataFrame:
    """Billing rows reduced to the resource key, export time and exact cost."""
    return billing.select(
        invoice_month().alias("invoice_month"),
        F.col("service.description").alias("service"),
        F.col("sku.description").alias("sku"),
        label_set().alias("label_set"),
        "currency",
        "export_time",
        as_money("cost").alias("cost"),
    )


def _alert_view(crossings: DataFrame) -> DataFrame:
    return crossings.select(
        "invoice_month",
        "service",
        "sku",
        labels_json("label_set").alias("labels"),
        "currency",
        F.col("crossed_at").alias("alert_time"),
        to_double(cents(F.col("total_at_crossing"))).alias("total_at_alert"),
    )


def cost_alerts(billing: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """All alerts over a whole table at once (the result the stream converges to)."""
    crossings = first_crossing(resource_rows(billing), KEYS, "export_time", "cost", threshold)
    return _alert_view(crossings)


def alert_batch(batch: DataFrame, batch_id: int, work_dir: str, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Take one micro-batch into the stored costs and write the alerts it raises."""
    spark, costs_root, alerts_root = batch.sparkSession, os.path.join(work_dir, "costs"), os.path.join(work_dir, "alerts")
    resource = F.struct(*KEYS).alias("resource")
    month = F.when(is_valid_month("resource.invoice_month"), F.col("resource.invoice_month")).otherwise("other").alias("part")
    sums = resource_rows(batch.where("export_time IS NOT NULL")).groupBy(resource, "export_time").agg(F.sum("cost").alias("cost"))
    added = sums.select(month, "resource", "export_time", "cost")
    write_batch(added, costs_root, batch_id, "part")

    costs = read_batches(spark, costs_root, added.schema).where(F.col("batch") <= batch_id)
    history = costs
    # The first batch is all there is, and nothing has alerted before it.
    if batch_id > 0:
        new = costs.where(F.col("batch") == batch_id)
        # A few months at most, however many rows the batch has.
        months = [row.part for row in new.select("part").distinct().collect()]
        alerted = read_batches(spark, alerts_root, _STORED_DDL).where(F.col("batch") < batch_id).select(resource)
        quiet = new.select("resource").distinct().join(alerted, "resource", "left_anti")
        history = costs.where(F.col("part").isin(months)).join(quiet, "resource", "left_semi")
    # One shuffle by resource does for the join and the running totals, as each batch was added up by time.
    crossings = first_crossing(history, ["resource"], "export_time", "cost", threshold, summed=True)
    write_batch(crossings.select("resource.*", "crossed_at", "total_at_crossing"), alerts_root, batch_id)


def start_cost_alerts(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream from ``source_path``; progress, costs and alerts live under ``work_dir``."""
    stream = billing_stream(spark, source_path, max_files_per_trigger)
    return start(stream, lambda batch, batch_id: alert_batch(batch, batch_id, work_dir, threshold), work_dir, available_now=available_now)


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every alert raised so far; none before the first batch."""
    return _alert_view(read_batches(spark, os.path.join(work_dir, "alerts"), _STORED_DDL))


def run_cost_alerts(spark: SparkSession, source_path: str, work_dir: str, **options) -> DataFrame:
    """Process everything available in ``source_path`` and return every alert raised."""
    query = start_cost_alerts(spark, source_path, work_dir, available_now=True, **options)
    query.awaitTermination()
    return read_alerts(spark, work_dir)
