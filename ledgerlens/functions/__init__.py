"""Column-level building blocks: filters, flags, label keys and exact money sums."""

from ledgerlens.functions.billing import (
    CPU_AND_MEMORY_TEXTS,
    GKE_LABEL_KEYS,
    PREEMPTIBLE_TEXT,
    cost_above,
    cpu_and_memory,
    credit_amount,
    credit_sum,
    credit_total,
    current_month,
    gross_cost,
    has_label_key,
    in_month,
    invoice_month,
    is_gke,
    is_valid_month,
    label_set,
    labels_json,
    month_slice,
    net_cost,
    nonzero_cost,
    resolve_month,
    service_is,
    sku_contains,
    sku_matches,
    usage_amount,
    validate_month,
)
from ledgerlens.functions.money import MONEY, USAGE, as_money, cents, money_sum, money_sum_or_zero, ratio, rounded, to_double, usage_sum, zero

__all__ = [
    "CPU_AND_MEMORY_TEXTS",
    "GKE_LABEL_KEYS",
    "MONEY",
    "PREEMPTIBLE_TEXT",
    "USAGE",
    "as_money",
    "cents",
    "cost_above",
    "cpu_and_memory",
    "credit_amount",
    "credit_sum",
    "credit_total",
    "current_month",
    "gross_cost",
    "has_label_key",
    "in_month",
    "invoice_month",
    "is_gke",
    "is_valid_month",
    "label_set",
    "labels_json",
    "money_sum",
    "month_slice",
    "money_sum_or_zero",
    "net_cost",
    "nonzero_cost",
    "ratio",
    "resolve_month",
    "rounded",
    "service_is",
    "sku_contains",
    "sku_matches",
    "to_double",
    "usage_amount",
    "usage_sum",
    "validate_month",
    "zero",
]
