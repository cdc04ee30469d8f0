"""Reading tables as streams of files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.billing import BILLING_DDL


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files, or a single one, as a file stream.

    New files landing in the folder are picked up by later micro-batches; the
    stream's checkpoint records which files were read, so a restart neither
    skips nor re-reads one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path):
        return reader.parquet(path)
    # The file source lists a folder; a glob that matches exactly one file reads just that file.
    folder, name = os.path.split(path)
    return reader.parquet(os.path.join(folder, name[:-1] + "[" + name[-1] + "]"))


def billing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Billing rows as a file stream."""
    return parquet_stream(spark, path, BILLING_DDL, max_files_per_trigger)
