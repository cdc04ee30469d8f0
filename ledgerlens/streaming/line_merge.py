"""Upserting file deliveries into a line table keyed by (file_name, line_no), as they land.

Spark's streaming state keeps the first and the last delivery of every line. A
micro-batch emits the lines it delivered with their new state; the later
delivery of a line replaces the stored one, and applying a delivery twice
changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.exports import line_table, merge_deliveries
from ledgerlens.streaming.export_ingest import jsonl_stream, record_stream
from ledgerlens.streaming.updates import newest, read_batches, start, write_batch

STATE_DDL = (
    "file_name STRING, line_no BIGINT, "
    "first STRUCT<received_at: TIMESTAMP, record: STRING>, "
    "last STRUCT<received_at: TIMESTAMP, record: STRING>, "
    "delivered ARRAY<TIMESTAMP>"
)


def start_line_merge(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    *,
    jsonl: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging deliveries landing in ``landing`` (JSON-lines files, or Parquet line batches) into the line table."""
    source = jsonl_stream if jsonl else record_stream
    merged = merge_deliveries(None, source(spark, landing, max_files_per_trigger))
    return start(merged, lambda rows, batch: write_batch(rows, os.path.join(work_dir, "lines"), batch), work_dir, output_mode="update", available_now=available_now)


def read_line_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The line table: latest line per key, its delivery count and whether it changed."""
    return line_table(newest(read_batches(spark, os.path.join(work_dir, "lines"), STATE_DDL), ["file_name", "line_no"], []))
