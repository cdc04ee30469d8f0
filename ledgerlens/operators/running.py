"""Running totals over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import zero


def first_crossing(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount_col: str,
    threshold: float,
    *,
    start: DataFrame | None = None,
    summed: bool = False,
) -> DataFrame:
    """For each key, the earliest time at which the running total of ``amount_col`` exceeds ``threshold``.

    The running total at time t sums every row of the key with time <= t
    (rows sharing a time enter together; NULL amounts count as 0), plus the
    key's ``_start`` total from ``start`` when given. Rows without a time
    belong to no total. Returns ``keys``, ``crossed_at`` and
    ``total_at_crossing`` for keys that cross.

    Rows are summed per key and time first, before and after the shuffle, so a
    key brings one row per distinct time to its window however many rows it has.
    That takes a shuffle of its own, which ``summed`` leaves out for rows that
    are few for each key and time already.
    """
    amount = F.coalesce(F.col(amount_col), zero()).alias("_amount")
    rows = df.where(F.col(time_col).isNotNull()).select(*keys, F.col(time_col).alias("_t"), amount)
    if start is not None:
        # A NULL time sorts first, so the start total is part of every later one.
        before = F.lit(None).cast(rows.schema["_t"].dataType).alias("_t")
        rows = rows.unionByName(start.select(*keys, before, F.col("_start").alias("_amount")))
    steps = rows if summed else rows.groupBy(*keys, "_t").agg(F.sum("_amount").alias("_amount"))
    # Rows of the same time are in each other's running total.
    running = steps.withColumn("_running", F.sum("_amount").over(Window.partitionBy(*keys).orderBy("_t")))
    crossed = running.where(F.col("_t").isNotNull() & (F.col("_running") > F.lit(threshold)))
    first = crossed.groupBy(*keys).agg(F.min(F.struct("_t", "_running")).alias("_first"))
    return first.select(*keys, F.col("_first._t").alias("crossed_at"), F.col("_first._running").alias("total_at_crossing"))
