"""Where a bill's changes come from, and its subtotals along every dimension."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.billing import amount_or_zero, credit_total, invoice_month, is_valid_month, resolve_month
from ledgerlens.functions.money import cents, to_double
from ledgerlens.operators.aggregate import cost_breakdown, with_subtotals
from ledgerlens.plans.reports import month_rows

DIMENSIONS = ["service", "project_id", "region"]


def _dimensions() -> list[Column]:
    return [F.col("service.description").alias("service"), F.col("project.id").alias("project_id"), F.col("location.region").alias("region")]


def month_before(month: str) -> str:
    """The calendar month before a ``YYYYMM`` month."""
    year, number = int(month[:4]), int(month[4:])
    return f"{year - 1}12" if number == 1 else f"{year}{number - 1:02d}"


def explain_cost_change(billing: DataFrame, month: str | None = None, min_share: str = "0.25") -> DataFrame:
    """Why a month's bill rose or fell: the most specific segments that account for ``min_share`` of the change.

    A segment is the rows of a currency with one chosen service, project, region
    or label (key and value), or a combination of these. Its share is its own
    change in net cost since the calendar month before, over the currency's.
    Segments overlap, and one is left out when a more specific one within it
    also has the share. A missing value cannot be chosen; columns not chosen are
    NULL. Rows are added up by segment value before they are repeated for each
    combination.
    """
    month = resolve_month(month)
    net = amount_or_zero("cost") + credit_total()
    current = invoice_month() == month
    sums = ["previous_cost", "cost", "change"]
    groups = cost_breakdown(
        month_rows(billing, [month_before(month), month]),
        ["currency", *_dimensions(), "labels"],
        [F.sum(F.when(~current, net).otherwise(0)).alias("previous_cost"), F.sum(F.when(current, net).otherwise(0)).alias("cost"), F.sum(F.when(current, net).otherwise(-net)).alias("change")],
    )
    label = ["label_key", "label_value"]
    labelled = groups.select("currency", *DIMENSIONS, *sums, F.inline(F.array_distinct("labels")).alias(*label)).where("label_key IS NOT NULL AND label_value IS NOT NULL")
    segments = with_subtotals(groups, DIMENSIONS, sums, keep=["currency"]).where(F.size("level") > 0)
    segments = segments.unionByName(with_subtotals(labelled, DIMENSIONS, sums, keep=["currency", *label]), allowMissingColumns=True)
    for name in DIMENSIONS:
        segments = segments.where(F.col(name).isNotNull() | ~F.array_contains("level", name))

    totals = groups.groupBy(F.col("currency").alias("of")).agg(F.sum("change").alias("total"))
    part = F.col("total").cast("decimal(34,15)") * F.lit(Decimal(min_share))
    enough = ((F.col("total") > 0) & (F.col("change") >= part)) | ((F.col("total") < 0) & (F.col("change") <= part))
    found = segments.join(totals, F.col("currency").eqNullSafe(F.col("of"))).where(enough)

    # Every less specific segment around one that counts is left out.
    choices = [*DIMENSIONS, label]

    def segment(chosen: tuple[bool, ...]) -> Column:
        names = [(name, take) for group, take in zip(choices, chosen, strict=True) for name in ([group] if isinstance(group, str) else group)]
        return F.struct("currency", *[(F.col(name) if take else F.lit(None).cast("string")).alias(name) for name, take in names])

    own = segment((True,) * len(choices))
    found = found.withColumn("segment", own)
    around = found.select("segment", F.explode(F.array(*map(segment, product((True, False), repeat=len(choices))))).alias("wider")).where("wider <> segment")
    best = found.join(around.select(F.col("wider").alias("segment")).distinct(), "segment", "left_anti")
    return best.select("currency", *DIMENSIONS, *label, *[to_double(F.col(name)).alias(name) for name in sums], (to_double(F.col("change")) / to_double(F.col("total"))).alias("share"))


def cost_cube(billing: DataFrame) -> DataFrame:
    """Gross and net cost of every month by service, project and region, with all subtotals.

    ``level`` names the dimensions that a row is broken down by, joined by
    commas, and is empty for the month's total in a currency. A dimension that
    is not in it is NULL; one that is in it and NULL stands for charges without
    that value. One pass over the rows makes the finest groups, and subtotals
    are made of those.
    """
    groups = cost_breakdown(
        billing.where(is_valid_month(invoice_month())),
        [invoice_month().alias("invoice_month"), "currency", *_dimensions()],
        [F.count("*").alias("rows"), F.sum(amount_or_zero("cost")).alias("gross_cost"), F.sum(amount_or_zero("cost") + credit_total()).alias("net_cost")],
    )
    cube = with_subtotals(groups, DIMENSIONS, ["rows", "gross_cost", "net_cost"], keep=["invoice_month", "currency"])
    money = [to_double(cents(F.col(name))).alias(name) for name in ("gross_cost", "net_cost")]
    return cube.select("invoice_month", "currency", F.array_join("level", ",").alias("level"), *DIMENSIONS, "rows", *money)
