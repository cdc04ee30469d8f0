"""What a stream wrote, one folder for each micro-batch.

A micro-batch that runs again after a failure writes the same folder again, so
nothing is lost or doubled. No batch rewrites what another one wrote; a table
keyed by some columns is read as the newest row of each key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def write_batch(rows: DataFrame, root: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of a micro-batch, replacing what an earlier attempt at it left."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partitions).parquet(os.path.join(root, f"batch={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All rows written so far with the ``batch`` that wrote them; none before the first batch."""
    schema = StructType([*(StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields]).add("batch", "long")
    try:
        return spark.read.schema(schema).parquet(root).select(schema.names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def newest(rows: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The last row of each key by ``order``; later batches win where it ties."""
    others = [name for name in rows.columns if name not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order, "batch")).alias("last"))
    return last.select(*keys, "last.*").select(rows.columns)


def start(stream: DataFrame, apply, work_dir: str, *, output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Run ``apply`` on every micro-batch, with the progress kept under ``work_dir``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(apply).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
