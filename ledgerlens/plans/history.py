"""Looking back over many months: distinct resources from stored sketches, and periods of one price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.billing import invoice_month, is_valid_month, label_set
from ledgerlens.functions.clock import utc_date
from ledgerlens.functions.money import money_sum, to_double, usage_sum

# Base-two logarithm of a sketch's size; estimates are then within about 1%.
_SKETCH_POWER = 14


def resource_sketches(billing: DataFrame) -> DataFrame:
    """One mergeable sketch of the distinct resources of each invoice month and service.

    A resource is a SKU description, exact label list and currency. Sketches are
    a few kilobytes each, so many years of them can be stored and merged for any
    set of months without the billing rows.
    """
    resource = F.xxhash64("sku.description", label_set(), "currency")
    month = invoice_month().alias("invoice_month")
    return billing.where(is_valid_month("invoice.month")).groupBy(month, F.col("service.description").alias("service")).agg(F.hll_sketch_agg(resource, F.lit(_SKETCH_POWER)).alias("sketch"))


def distinct_resources(sketches: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """About how many distinct resources each service had in the ``months`` months up to and including each ``last_month``.

    A month that ends no stored month of the service has no row.
    """
    number = F.substring("invoice_month", 1, 4).cast("int") * 12 + F.substring("invoice_month", 5, 2).cast("int") - 1
    own = sketches.withColumn("number", number)
    # A sketch belongs to every span that ends up to ``months - 1`` months later.
    ends = F.explode(F.array(*[F.lit(months) for months in spans])).alias("months")
    spread = own.select("service", "sketch", "number", ends).select("service", "sketch", "months", F.explode(F.sequence("number", F.col("number") + F.col("months") - 1)).alias("number"))
    merged = spread.groupBy("service", "number", "months").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("resources"))
    present = own.select(F.col("service").alias("of"), F.col("number").alias("at"), "invoice_month")
    found = merged.join(present, F.col("service").eqNullSafe(F.col("of")) & (F.col("number") == F.col("at")))
    return found.select("service", F.col("invoice_month").alias("last_month"), "months", "resources")


def price_periods(billing: DataFrame, min_change: float = 0.01) -> DataFrame:
    """Each SKU's history of unit prices as periods in which the price stayed the same.

    The price of a UTC day is what the SKU cost in all, before credits, over
    what was used, refunds and free usage aside. A new period begins on a day
    whose price is off the day before it by more than ``min_change`` of that, and
    by more than costs rounded to a millionth can explain. Returns ``first_day``,
    ``last_day``, ``unit_price`` over the period and its relative ``change``
    from the period before (NULL for the first).
    """
    keys = ["sku_id", "currency", "unit"]
    daily = (
        billing.where((F.col("cost") > 0) & (F.col("usage.amount_in_pricing_units") > 0))
        .groupBy(F.col("sku.id").alias("sku_id"), "currency", F.col("usage.pricing_unit").alias("unit"), utc_date("usage_start_time").alias("day"))
        .agg(money_sum("cost").alias("cost"), usage_sum().alias("amount"), F.count("*").alias("rows"))
        .withColumn("price", to_double(F.col("cost")) / to_double(F.col("amount")))
        .withColumn("unsure", F.col("rows") * 1e-6 / to_double(F.col("amount")))
    )
    in_time = Window.partitionBy(*keys).orderBy("day")
    move = F.abs(F.col("price") - F.lag("price").over(in_time))
    steps = daily.withColumn("moved", (move > F.lag("price").over(in_time) * min_change) & (move > F.col("unsure") + F.lag("unsure").over(in_time)))
    numbered = steps.withColumn("period", F.count_if(F.coalesce("moved", F.lit(False))).over(in_time))
    periods = numbered.groupBy(*keys, "period").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), (to_double(F.sum("cost")) / to_double(F.sum("amount"))).alias("unit_price")
    )
    before = F.lag("unit_price").over(Window.partitionBy(*keys).orderBy("period"))
    return periods.select(*keys, "first_day", "last_day", "unit_price", (F.col("unit_price") / before - 1).alias("change"))
