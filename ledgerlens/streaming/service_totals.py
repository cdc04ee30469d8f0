"""Net cost per month, service and currency kept up to date as billing rows stream in.

Spark's stateful streaming aggregation holds the exact running sums per key,
and each micro-batch emits the new sums of the keys it changed. Late rows
simply update the month they belong to. The stream's checkpoint lets a restart
go on without losing or doubling a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.billing import credit_total, invoice_month
from ledgerlens.functions.money import as_money, cents, to_double
from ledgerlens.streaming.source import billing_stream
from ledgerlens.streaming.updates import newest, read_batches, start, write_batch

KEYS = ["invoice_month", "service", "currency"]
STATE_DDL = "invoice_month STRING, service STRING, currency STRING, rows BIGINT, cost_sum DECIMAL(37,15), credit_sum DECIMAL(37,15), last_export_time TIMESTAMP"


def service_totals_state(billing: DataFrame) -> DataFrame:
    """Exact per-key sums; works on a stream (as streaming state) and on a table alike."""
    return billing.groupBy(
        invoice_month().alias("invoice_month"), F.col("service.description").alias("service"), "currency"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(as_money("cost")).alias("cost_sum"),
        F.sum(credit_total()).alias("credit_sum"),
        F.max("export_time").alias("last_export_time"),
    )


def service_totals_view(state: DataFrame) -> DataFrame:
    """The public form: rounded net cost per key."""
    return state.select(
        *KEYS,
        "rows",
        to_double(cents(F.col("cost_sum") + F.col("credit_sum"))).alias("net_cost"),
        "last_export_time",
    )


def start_service_totals(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source_path`` into the table under ``work_dir``."""
    changed = service_totals_state(billing_stream(spark, source_path, max_files_per_trigger))
    return start(changed, lambda rows, batch: write_batch(rows, os.path.join(work_dir, "service_totals"), batch), work_dir, output_mode="update", available_now=available_now)


def read_service_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest totals of every key."""
    return service_totals_view(newest(read_batches(spark, os.path.join(work_dir, "service_totals"), STATE_DDL), KEYS, []))


def run_service_totals(spark: SparkSession, source_path: str, work_dir: str, **options) -> DataFrame:
    """Process everything available in ``source_path`` and return the resulting totals."""
    query = start_service_totals(spark, source_path, work_dir, available_now=True, **options)
    query.awaitTermination()
    return read_service_totals(spark, work_dir)
