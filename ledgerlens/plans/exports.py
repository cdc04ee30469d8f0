"""From raw export lines to the billing table: quarantine, ingest, redelivery merge, file summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.exports import checked_lines, latest_checked


def quarantine_export_records(records: DataFrame) -> DataFrame:
    """Latest-delivery lines that cannot become billing rows, each with the first reason it fails."""
    bad = latest_checked(records).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "received_at", "reason", "record")


def ingest_export_records(records: DataFrame) -> DataFrame:
    """Latest-delivery lines that pass every check, parsed into the billing layout.

    Keeps ``file_name``, ``line_no`` and ``received_at`` so each billing row
    can be traced to its line; identical records on different lines stay
    separate rows.
    """
    good = latest_checked(records, with_billing=True).where(F.col("reason").isNull())
    return good.select("file_name", "line_no", "received_at", "billing.*")


def write_billing_table(billing: DataFrame, path: str) -> None:
    """Store billing rows partitioned by invoice month; rewriting a month replaces only that month."""
    (
        billing.withColumn("invoice_month", F.col("invoice.month"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("invoice_month")
        .parquet(path)
    )


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Store quarantined lines with their reasons, partitioned by reason."""
    quarantined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reason").parquet(path)


def merge_deliveries(state: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the line table keyed by (file_name, line_no).

    The table keeps, per line, its first and last delivery (by
    ``received_at``) and the set of delivery times, so applying a delivery a
    second time changes nothing and the order in which batches arrive does
    not matter.
    """
    batch = deliveries.groupBy("file_name", "line_no").agg(
        F.min(F.struct("received_at", "record")).alias("first"),
        F.max(F.struct("received_at", "record")).alias("last"),
        F.collect_set("received_at").alias("delivered"),
    )
    if state is None:
        return batch
    both = state.select(*batch.columns).unionByName(batch)
    # A line has only a handful of deliveries, so each group stays small.
    return both.groupBy("file_name", "line_no").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.array_distinct(F.flatten(F.collect_list("delivered"))).alias("delivered"),
    )


def line_table(state: DataFrame) -> DataFrame:
    """The keyed line table's public form: latest line, delivery count, and whether it changed."""
    return state.select(
        "file_name",
        "line_no",
        F.col("last.received_at").alias("received_at"),
        F.col("last.record").alias("record"),
        F.size("delivered").cast("bigint").alias("deliveries"),
        (F.col("last.record") != F.col("first.record")).alias("changed"),
    )


def merge_export_redeliveries(records: DataFrame) -> DataFrame:
    """All deliveries applied at once to an empty line table."""
    return line_table(merge_deliveries(None, records))


def export_file_summary(records: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, lines and invalid lines of the latest delivery, and lines changed since the first."""
    files = records.groupBy("file_name").agg(
        F.countDistinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    # Lines are spread by (file, line) so the JSON checks run in parallel and the
    # per-line step below reuses that partitioning; the per-file table is one row
    # per file, small next to the lines, and adaptive execution broadcasts it.
    checked = checked_lines(records.repartition("file_name", "line_no")).drop("_obj")
    tagged = checked.join(files.select("file_name", "first_received_at", "last_received_at"), "file_name")
    is_first = F.col("received_at") == F.col("first_received_at")
    is_last = F.col("received_at") == F.col("last_received_at")
    per_line = tagged.where(is_first | is_last).groupBy("file_name", "line_no").agg(
        F.max(F.when(is_first, F.col("record"))).alias("_first"),
        F.max(F.when(is_last, F.col("record"))).alias("_last"),
        F.max(is_first.cast("int")).alias("_in_first"),
        F.max(is_last.cast("int")).alias("_in_last"),
        F.max(F.when(is_last & F.col("reason").isNotNull(), F.lit(1))).alias("_invalid"),
    )
    differs = (F.col("_in_first") == 0) | (F.col("_in_last") == 0) | (F.col("_first") != F.col("_last"))
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.when(F.col("_in_last") == 1, F.lit(1))).alias("lines"),
        F.count(F.when(F.col("_invalid") == 1, F.lit(1))).alias("invalid_lines"),
        F.count(F.when(differs, F.lit(1))).alias("changed_lines"),
    )
    out = files.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        "deliveries",
        "first_received_at",
        "last_received_at",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("invalid_lines", F.lit(0)).cast("bigint").alias("invalid_lines"),
        F.coalesce("changed_lines", F.lit(0)).cast("bigint").alias("changed_lines"),
    )
