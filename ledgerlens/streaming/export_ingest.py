"""Loading export files into the billing table as they land.

Each micro-batch holds newly delivered lines. They are checked and written as
they are, split by ``part``: the invoice month of a good line, or the reason why
a line is bad. Of the deliveries of a line, the latest (by ``received_at``)
counts, so the order in which files arrive does not matter, a redelivered file
corrects its earlier lines, and a line that moves to another month or turns bad
leaves its old place. Nothing that is stored is rewritten. The stream's
checkpoint records which files were read, so a restart neither skips a file nor
loads one twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.billing import is_valid_month
from ledgerlens.session import own_session
from ledgerlens.sources.billing import BILLING_DDL
from ledgerlens.sources.exports import latest_checked
from ledgerlens.streaming.source import parquet_stream
from ledgerlens.streaming.updates import newest, read_batches, start, write_batch

KEYS = ["file_name", "line_no"]
RECORD_DDL = "file_name STRING, line_no BIGINT, received_at TIMESTAMP, record STRING"
# ``billing`` holds the fields of a good line, ``record`` the text of a bad one.
LINES_DDL = f"{RECORD_DDL}, billing STRUCT<{BILLING_DDL}>, part STRING"


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines landed as Parquet files of (file_name, line_no, received_at, record)."""
    return parquet_stream(spark, path, RECORD_DDL, max_files_per_trigger)


# The logical name of an export file: its path from the export's top folder on. A
# redelivery may land under another folder but keeps this name.
EXPORT_NAME = r"(billing-export/.+)$"


def jsonl_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, name_pattern: str = EXPORT_NAME
) -> DataFrame:
    """Delivered lines read straight from JSON-lines export files.

    Each file is read whole (export files are bounded chunks) and split into
    numbered lines. The file's name is the part of its path matched by
    ``name_pattern`` (the whole path when nothing matches), and its
    modification time is when the delivery was received.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("received_at")
    )
    name = F.regexp_extract(F.col("path"), name_pattern, 1)
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    lines = files.select(
        F.when(name != "", name).otherwise(F.col("path")).alias("file_name"),
        "received_at",
        F.posexplode(F.split(body, "\n")).alias("pos", "record"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "received_at", "record")


def _lines(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(work_dir, "lines"), LINES_DDL)


def ingest_batch(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Check one batch of delivered lines and store them."""
    checked = latest_checked(batch, with_billing=True)
    good = F.col("reason").isNull()
    lines = checked.select(*KEYS, "received_at", F.when(~good, F.col("record")).alias("record"), "billing", F.when(good, F.col("billing.invoice.month")).otherwise(F.col("reason")).alias("part"))
    write_batch(lines, os.path.join(work_dir, "lines"), batch_id, "part")


def changed_months(spark: SparkSession, work_dir: str, batch_id: int) -> list[str]:
    """Invoice months in which the lines of a batch are, or were before it."""
    lines = _lines(spark, work_dir).select(*KEYS, "part", "batch")
    places = lines.join(lines.where(F.col("batch") == batch_id).select(*KEYS), KEYS, "left_semi").where(is_valid_month("part"))
    return sorted(row.part for row in places.select("part").distinct().collect())


def start_export_ingest(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    *,
    jsonl: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading files landing in ``landing`` into the tables under ``work_dir``."""
    source = jsonl_stream if jsonl else record_stream
    stream = source(own_session(spark), landing, max_files_per_trigger)
    return start(stream, lambda batch, batch_id: ingest_batch(batch, batch_id, work_dir), work_dir, available_now=available_now)


def _current(lines: DataFrame) -> DataFrame:
    return newest(lines, KEYS, ["received_at"])


def read_billing(spark: SparkSession, work_dir: str, months: list[str] | None = None) -> DataFrame:
    """The billing table, with ``file_name``, ``line_no`` and ``received_at`` of each row and its ``invoice_month``.

    For some ``months``, whole lines are read only from these and from the parts
    to which lines of theirs have moved since.
    """
    lines = _lines(spark, work_dir)
    if months is not None:
        keys = lines.where(F.col("part").isin(months)).select(*KEYS).distinct()
        # One row per month and reason at most.
        parts = [row.part for row in lines.select(*KEYS, "part").join(keys, KEYS, "left_semi").select("part").distinct().collect()]
        lines = lines.where(F.col("part").isin(parts))
    good = _current(lines).where(F.col("billing").isNotNull() if months is None else F.col("part").isin(months))
    return good.select(*KEYS, "received_at", "billing.*", F.col("part").alias("invoice_month"))


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """The lines that cannot become billing rows, each with the first reason."""
    return _current(_lines(spark, work_dir)).where("billing IS NULL").select(*KEYS, "received_at", F.col("part").alias("reason"), "record")
