"""The printed form of report rows, as text columns computed in Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.plans.reports import non_preemptible_costs

_LABELS = "array<struct<key:string,value:string>>"
_CENTS = DecimalType(20, 2)


def number_text(col: Column | str) -> Column:
    """A rounded amount with at most two decimals: trailing zeros and point dropped (150, 100.5, -4)."""
    c = F.col(col) if isinstance(col, str) else col
    fixed = c.cast(_CENTS).cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), "\\.$", "")


def fixed_text(col: Column | str) -> Column:
    """An amount with exactly two decimals (180.00)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(_CENTS).cast("string")


def labels_text(col: Column | str = "labels") -> Column:
    """One ``key: value`` line per label of a JSON label list, NULLs written as null; '' for []."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(c, _LABELS)
    lines = F.transform(
        parsed,
        lambda l: F.concat(F.coalesce(l["key"], F.lit("null")), F.lit(": "), F.coalesce(l["value"], F.lit("null")), F.lit("\n")),
    )
    return F.coalesce(F.array_join(lines, ""), F.lit(""))


def with_display_columns(report: DataFrame) -> DataFrame:
    """Add the text a person reads for each row: labels, cost, usage and credit lines, where present."""
    out = report
    cols = set(report.columns)
    if "labels" in cols:
        out = out.withColumn("labels_text", labels_text("labels"))
    if {"total_cost", "currency"} <= cols:
        out = out.withColumn("cost_text", F.concat(F.coalesce(number_text("total_cost"), F.lit("null")), F.lit(" "), F.coalesce("currency", F.lit("null"))))
    if {"amount", "unit"} <= cols:
        out = out.withColumn(
            "usage_text",
            F.concat(
                F.coalesce(number_text("amount"), F.lit("null")), F.lit(" "), F.coalesce(F.col("unit"), F.lit("null")), F.lit("s")
            ),
        )
    if {"credit_name", "credit_amount", "currency"} <= cols:
        out = out.withColumn(
            "credit_text",
            F.concat(F.col("credit_name"), F.lit("\n"), number_text("credit_amount"), F.lit(" "), F.col("currency")),
        )
    if {"cost_after_credit", "currency"} <= cols:
        out = out.withColumn("cost_after_credit_text", F.concat(fixed_text("cost_after_credit"), F.lit(" "), F.col("currency")))
    return out


def report_display_columns(billing: DataFrame, month: str | None = None) -> DataFrame:
    """The CPU and memory report of a month with its printed text as columns."""
    shown = with_display_columns(non_preemptible_costs(billing, month))
    return shown.select(
        "labels",
        "description",
        "currency",
        "unit",
        "credit_name",
        "labels_text",
        "cost_text",
        "usage_text",
        "credit_text",
        "cost_after_credit_text",
    )
