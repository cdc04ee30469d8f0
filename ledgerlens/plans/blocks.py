"""Single-purpose views of one invoice month: the pieces the reports are built from.

Each takes the billing table and a month and returns flat, typed columns, so
every filter, flag, credit operator and aggregate can be used and checked on
its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.billing import (
    CPU_AND_MEMORY_TEXTS,
    GKE_LABEL_KEYS,
    PREEMPTIBLE_TEXT,
    cost_above,
    credit_amount,
    credit_sum,
    credit_total,
    gross_cost,
    has_label_key,
    label_set,
    labels_json,
    month_slice,
    net_cost,
    nonzero_cost,
    service_is,
    sku_contains,
    sku_matches,
    usage_amount,
)
from ledgerlens.functions.money import cents, to_double
from ledgerlens.operators.credits import credit_name_or_blank, explode_credits
from ledgerlens.operators.ranking import cost_order, top_rows
from ledgerlens.sources.billing import REPORT_FIELDS, require_fields


def billing_line_items(billing: DataFrame, month: str | None = None) -> DataFrame:
    """One invoice month of nested billing rows as plain, named columns.

    Fails at once if a field the reports need is missing. Values are copied
    unchanged and repeats are kept; ``labels`` becomes compact JSON and
    ``n_credits`` counts the credit entries (0 for NULL).
    """
    rows = month_slice(require_fields(billing, list(REPORT_FIELDS) + ["sku.id"]), month)
    return rows.select(
        F.col("service.description").alias("service"),
        F.col("sku.description").alias("sku"),
        F.col("sku.id").alias("sku_id"),
        "cost",
        "currency",
        F.col("usage.amount_in_pricing_units").alias("amount"),
        F.col("usage.pricing_unit").alias("unit"),
        labels_json("labels").alias("labels"),
        F.coalesce(F.array_size("credits"), F.lit(0)).cast("int").alias("n_credits"),
        F.col("invoice.month").alias("invoice_month"),
    )


def _selected_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("sku.id").alias("sku_id"),
        F.col("sku.description").alias("sku"),
        "cost",
        "currency",
        labels_json("labels").alias("labels"),
    )


def service_filter(billing: DataFrame, month: str | None = None, service: str = "Cloud Storage") -> DataFrame:
    """Billing rows of a month whose service description equals ``service`` exactly."""
    return _selected_rows(month_slice(billing, month).where(service_is(service)))


def sku_contains_filter(billing: DataFrame, month: str | None = None, text: str = "Network") -> DataFrame:
    """Billing rows of a month whose SKU description contains ``text`` (case-sensitive)."""
    if not text:
        raise ValueError("text must not be empty")
    return _selected_rows(month_slice(billing, month).where(sku_contains(text)))


def sku_match_filter(
    billing: DataFrame,
    month: str | None = None,
    any_of: Sequence[str] = CPU_AND_MEMORY_TEXTS,
    none_of: Sequence[str] = (PREEMPTIBLE_TEXT,),
) -> DataFrame:
    """Billing rows of a month whose SKU contains one of ``any_of`` and none of ``none_of``."""
    return _selected_rows(month_slice(billing, month).where(sku_matches(tuple(any_of), tuple(none_of))))


def label_key_flag(billing: DataFrame, month: str | None = None, keys: Sequence[str] = GKE_LABEL_KEYS) -> DataFrame:
    """Each billing row of a month with a three-valued flag: does a label key equal one of ``keys``."""
    return month_slice(billing, month).select(
        F.col("sku.id").alias("sku_id"),
        "cost",
        labels_json("labels").alias("labels"),
        has_label_key(*keys).alias("has_key"),
    )


def exploded_credits(billing: DataFrame, month: str | None = None) -> DataFrame:
    """One row per credit of each billing row of a month; rows without credits appear once."""
    rows = month_slice(billing, month)
    exploded = explode_credits(rows, keep=["sku", "cost", "currency"])
    return exploded.select(
        F.col("sku.id").alias("sku_id"),
        "cost",
        "currency",
        "credit_index",
        F.col("credit.name").alias("credit_name"),
        F.col("credit.amount").alias("credit_amount"),
    )


def row_credit_total(billing: DataFrame, month: str | None = None) -> DataFrame:
    """Each billing row of a month with the exact, unrounded sum of its own credits."""
    return month_slice(billing, month).select(
        F.col("sku.id").alias("sku_id"),
        "cost",
        to_double(credit_total()).alias("credit_total"),
    )


def gross_and_net_cost(billing: DataFrame, month: str | None = None) -> DataFrame:
    """Gross, credit and net cost of each service, SKU and currency in a month."""
    agg = (
        month_slice(billing, month)
        .groupBy(F.col("service.description").alias("service"), F.col("sku.description").alias("sku"), "currency")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            gross_cost().alias("gross_cost"),
            cents(credit_sum()).alias("credit_total"),
            net_cost().alias("net_cost"),
        )
    )
    return agg.select(
        "service",
        "sku",
        "currency",
        "rows",
        to_double(F.col("gross_cost")).alias("gross_cost"),
        to_double(F.col("credit_total")).alias("credit_total"),
        to_double(F.col("net_cost")).alias("net_cost"),
    )


def usage_by_unit(billing: DataFrame, month: str | None = None) -> DataFrame:
    """Usage of each SKU in a month per pricing unit; units are never mixed."""
    agg = (
        month_slice(billing, month)
        .groupBy(F.col("sku.description").alias("sku"), F.col("usage.pricing_unit").alias("unit"))
        .agg(F.count(F.lit(1)).alias("rows"), usage_amount().alias("amount"))
    )
    return agg.select("sku", "unit", "rows", to_double(F.col("amount")).alias("amount"))


def credits_by_name(billing: DataFrame, month: str | None = None) -> DataFrame:
    """Total credit of a month per credit name and currency; rows without credits fall under ''."""
    exploded = explode_credits(month_slice(billing, month), keep=["currency"])
    agg = exploded.groupBy("currency", credit_name_or_blank().alias("credit_name")).agg(
        F.count(F.lit(1)).alias("entries"),
        credit_amount().alias("credit_amount"),
    )
    return agg.select("currency", "credit_name", "entries", to_double(F.col("credit_amount")).alias("credit_amount"))


def cost_by_labels(billing: DataFrame, month: str | None = None) -> DataFrame:
    """Gross cost of a month per exact label list (order matters) and currency."""
    agg = (
        month_slice(billing, month)
        .groupBy(label_set().alias("label_set"), "currency")
        .agg(F.count(F.lit(1)).alias("rows"), gross_cost().alias("total_cost"))
    )
    return agg.select(labels_json("label_set").alias("labels"), "currency", "rows", to_double(F.col("total_cost")).alias("total_cost"))


def _sku_totals(billing: DataFrame, month: str | None) -> DataFrame:
    return (
        month_slice(billing, month)
        .groupBy(F.col("sku.description").alias("sku"), "currency")
        .agg(gross_cost().alias("total_cost"))
    )


def nonzero_costs(billing: DataFrame, month: str | None = None) -> DataFrame:
    """SKU totals of a month whose gross cost, rounded to cents, is not zero."""
    kept = _sku_totals(billing, month).where(nonzero_cost())
    return kept.select("sku", "currency", to_double(F.col("total_cost")).alias("total_cost"))


def costs_above_threshold(billing: DataFrame, month: str | None = None, min_cost: float = 100) -> DataFrame:
    """SKU totals of a month whose gross cost, rounded to cents, exceeds ``min_cost``."""
    kept = _sku_totals(billing, month).where(cost_above(min_cost))
    return kept.select("sku", "currency", to_double(F.col("total_cost")).alias("total_cost"))


def top_costs(billing: DataFrame, month: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most expensive resources (SKU, currency, label list) of a month by gross cost, ranked."""
    agg = (
        month_slice(billing, month)
        .groupBy(F.col("sku.description").alias("sku"), "currency", label_set().alias("label_set"))
        .agg(gross_cost().alias("total_cost"))
        .where(nonzero_cost())
    )
    flat = agg.select("sku", "currency", labels_json("label_set").alias("labels"), to_double(F.col("total_cost")).alias("total_cost"))
    top = top_rows(flat, k, cost_order("total_cost", ("sku", "currency", "labels")), rank_col="rank")
    return top.select("rank", "sku", "currency", "labels", "total_cost")
