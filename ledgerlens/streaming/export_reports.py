"""The seven monthly reports kept up to date while export files land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.accounts import printed_reports
from ledgerlens.plans.runs import read_reports, run_months
from ledgerlens.session import own_session, stored
from ledgerlens.streaming.export_ingest import changed_months, ingest_batch, jsonl_stream, read_billing, record_stream
from ledgerlens.streaming.updates import start


def report_batch(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Load one batch of delivered lines, then run the reports again for the months it changed.

    A month that lost its last line, or whose reports are now empty, loses its
    stored rows.
    """
    spark = batch.sparkSession
    ingest_batch(batch, batch_id, work_dir)
    months = changed_months(spark, work_dir, batch_id)
    run_months(stored(read_billing(spark, work_dir, months), "changed-months"), os.path.join(work_dir, "reports"), months)


def start_export_reports(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    *,
    jsonl: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start turning files landing in ``landing`` into stored reports under ``work_dir``."""
    source = jsonl_stream if jsonl else record_stream
    stream = source(own_session(spark), landing, max_files_per_trigger)
    return start(stream, lambda batch, batch_id: report_batch(batch, batch_id, work_dir), work_dir, available_now=available_now)


def read_export_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every row of the stored reports with its month and printed text."""
    return printed_reports(read_reports(spark, os.path.join(work_dir, "reports")))


def run_export_reports(spark: SparkSession, landing: str, work_dir: str, **options) -> DataFrame:
    """Process everything that has landed and return the printed reports of every month."""
    start_export_reports(spark, landing, work_dir, **options).awaitTermination()
    return read_export_reports(spark, work_dir)
