"""Operators over the repeated ``labels`` record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_pairs(billing: DataFrame, keep: list[str]) -> DataFrame:
    """One row per distinct (key, value) pair of each billing row's labels.

    A pair listed twice on one row yields one row; rows without labels yield
    none. Adds ``key`` and ``value``; ``keep`` columns ride along.
    """
    pairs = billing.select(*[F.col(c) for c in keep], F.explode(F.array_distinct("labels")).alias("label"))
    return pairs.select(*[F.col(c) for c in keep], F.col("label.key").alias("key"), F.col("label.value").alias("value"))
