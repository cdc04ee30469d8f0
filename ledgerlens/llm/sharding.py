"""Contiguous shards of nearly equal byte size.

Documents are put in order of their id. Each range partition sums its own
sizes, the partition totals give every partition its global offset, and the
resulting prefix sums are cut at equal targets. Only ids and sizes are moved,
never texts, and the only table that one task sees whole has a row per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerlens.session import stored


def prefix_sums(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add the global position of every row in ``order``, from 0, and the sum of ``size`` over all rows before it.

    The new columns are ``position`` and ``before``; ``size`` must be BIGINT.
    """
    added = [StructField("range", IntegerType()), StructField("position", LongType()), StructField("before", LongType())]
    schema = StructType([*rows.schema.fields, *added])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, rows_before, size_before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sums = np.cumsum(batch.column(size).to_numpy(zero_copy_only=False).astype(np.int64))
            n = batch.num_rows
            own = {name: batch.column(name) for name in batch.schema.names}
            before = size_before + np.concatenate([[0], sums[:-1]]).astype(np.int64)[:n]
            yield pa.record_batch(own | {"range": np.full(n, here, dtype=np.int32), "position": rows_before + np.arange(n), "before": before})
            rows_before += n
            size_before += int(sums[-1]) if n else 0

    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local = stored(ranged.mapInArrow(within, schema), "prefix-sums")
    totals = local.groupBy("range").agg(F.count("*").alias("rows"), F.sum(size).alias("sizes"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"), F.coalesce(F.sum("sizes").over(earlier), F.lit(0)).alias("start"))
    placed = local.join(F.broadcast(offsets), "range")
    return placed.withColumn("position", F.col("position") + F.col("first")).withColumn("before", F.col("before") + F.col("start")).drop("range", "first", "start")


def text_bytes(text: Column | str = "text") -> Column:
    """UTF-8 bytes of a text, 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def assign_shards(sizes: DataFrame, n_shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """Deal rows to ``n_shards`` contiguous shards of nearly equal total ``size``.

    A row belongs to the shard in which its middle byte falls, so a shard
    differs from the target by less than one row on either side; a row larger
    than a shard leaves others empty. Sizes must be positive. Adds ``shard``
    (from 0) and ``slot``, the gapless position within the shard; all other
    columns stay. Rows with equal keys are ordered by their other columns.
    """
    placed = prefix_sums(sizes, [key, *(name for name in sizes.columns if name != key)], size)
    total = sizes.agg(F.sum(size)).first()[0] or 1
    middle = F.col("before").cast("decimal(38,0)") * 2 + F.col(size)
    placed = placed.withColumn("shard", F.least(F.floor(middle * n_shards / (2 * total)), F.lit(n_shards - 1)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("position") - F.col("first")).drop("position", "before", "first")


def write_shards(documents: DataFrame, n_shards: int, path: str, overhead: int = 8) -> None:
    """Write documents as Parquet under ``path``, one folder ``shard=N`` per shard, in order of ``doc_id``.

    Repeated rows of one ``doc_id`` stay together in the shard of the first. A
    column ``shard`` that the documents already have is replaced.
    """
    documents = documents.drop("shard")
    sizes = documents.groupBy("doc_id").agg(F.sum(text_bytes() + overhead).alias("size"))
    shards = assign_shards(sizes, n_shards).select("doc_id", "shard")
    placed = documents.join(shards, documents["doc_id"].eqNullSafe(shards["doc_id"])).select(documents["*"], "shard")
    placed.repartitionByRange("shard", "doc_id").sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(path)
