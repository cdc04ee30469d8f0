"""Sizing spend commitments from the distribution of hourly usage."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.billing import cpu_and_memory
from ledgerlens.functions.money import money_sum, to_double

# Discounts for commitments of one and of three years.
DISCOUNTS = ("0.28", "0.46")


def commitment_sizing(billing: DataFrame, discounts: Sequence[str] = DISCOUNTS) -> DataFrame:
    """The hourly CPU and memory spend each account should commit to, and what that saves.

    A commitment of ``c`` an hour costs ``c * (1 - discount)`` in every hour of
    the table, used or not, and covers spend up to ``c``. Raising it pays as long
    as more hours spend over ``c`` than the discounted share of all hours, so
    the best one is the lowest level of hourly spend at which that no longer
    holds, or zero. Hours are counted and added from the highest level down,
    over at most one row per account and hour.
    """
    hour = F.floor(F.unix_seconds("usage_start_time") / 3600)
    hours = billing.agg((F.max(hour) - F.min(hour) + 1).cast("decimal(10,0)")).scalar()
    keys = ["billing_account_id", "currency"]
    hourly = billing.where((F.col("cost") > 0) & cpu_and_memory()).groupBy(*keys, hour.alias("hour")).agg(money_sum("cost").alias("spend"))
    levels = hourly.groupBy(*keys, "spend").agg(F.count("*").alias("hours"), F.sum("spend").alias("spent"))

    higher = Window.partitionBy(*keys).orderBy(F.desc("spend")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*keys)
    counted = levels.select(
        *keys,
        "spend",
        F.coalesce(F.sum("hours").over(higher), F.lit(0)).alias("hours_over"),
        F.coalesce(F.sum("spent").over(higher), F.lit(0)).alias("spent_over"),
        F.sum("hours").over(every).alias("hours_used"),
        F.sum("spent").over(every).alias("spent"),
    )
    rates = F.array(*[F.struct(F.lit(float(text)).alias("discount"), (1 - F.lit(Decimal(text))).alias("rate")) for text in discounts])
    priced = counted.select("*", F.inline(rates)).withColumn("paid_hours", F.col("rate") * hours)
    best = priced.where("hours_over <= paid_hours").groupBy(*keys, "discount", "hours_used", "spent", "paid_hours").agg(F.min(F.struct("spend", "hours_over", "spent_over")).alias("level"))

    pays = F.col("hours_used") > F.col("paid_hours")
    commitment = F.when(pays, to_double(F.col("level.spend"))).otherwise(0.0)
    # What the commitment covers: hours below it in full, hours above it up to it.
    covered = to_double(F.col("spent") - F.col("level.spent_over")) + commitment * F.col("level.hours_over")
    saving = F.when(pays, F.greatest(covered - commitment * to_double(F.col("paid_hours")), F.lit(0.0))).otherwise(0.0)
    on_demand = to_double(F.col("spent"))
    return best.select(*keys, "discount", commitment.alias("commitment"), on_demand.alias("on_demand_cost"), (on_demand - saving).alias("committed_cost"), saving.alias("saving"))
