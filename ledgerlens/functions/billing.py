"""Column expressions over the nested billing export.

Every function returns a ``Column`` and reads the export's own nested fields,
so filters built from them are pushed into the Parquet scan and only the
leaves they name are read.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY, as_money, cents, money_sum, usage_sum, zero

_MONTH = re.compile(r"[0-9]{4}(0[1-9]|1[0-2])")
# The same pattern for Spark (Java regex); \z ends at the very end, where $ would also allow a final newline.
_MONTH_JAVA = r"^[0-9]{4}(0[1-9]|1[0-2])\z"

# Label keys that the Kubernetes engine puts on the nodes and volumes it creates.
GKE_LABEL_KEYS = ("goog-gke-node", "goog-gke-volume")

# SKU texts that mark regular CPU and memory SKUs, and the text of preemptible ones.
CPU_AND_MEMORY_TEXTS = ("Core", "Ram", "Cpu")
PREEMPTIBLE_TEXT = "Preemptible"


def validate_month(month: str) -> str:
    """Return ``month`` if it is an invoice month ``YYYYMM`` with MM 01 to 12, else raise."""
    if not isinstance(month, str) or not _MONTH.fullmatch(month):
        raise ValueError(f"invoice month must be YYYYMM with MM 01 to 12, got {month!r}")
    return month


def current_month() -> str:
    """The current invoice month on the UTC calendar."""
    return datetime.now(timezone.utc).strftime("%Y%m")


def resolve_month(month: str | None = None) -> str:
    """Validate a requested month, defaulting to the current UTC month."""
    return current_month() if month is None else validate_month(month)


def is_valid_month(col: Column | str) -> Column:
    """Whether a text column holds a well-formed invoice month ``YYYYMM``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(_MONTH_JAVA)


def invoice_month() -> Column:
    return F.col("invoice.month")


def in_month(month: str | None = None) -> Column:
    """Rows of one invoice month (the current UTC month by default)."""
    return invoice_month() == F.lit(resolve_month(month))


def month_slice(billing: DataFrame, month: str | None = None) -> DataFrame:
    """The rows of one invoice month.

    Where the table also carries a top-level ``invoice_month`` column (as the
    billing table written by the ingest does, partitioned by it), that
    column is filtered too, so only that month's files are read.
    """
    m = resolve_month(month)
    rows = billing.where(in_month(m))
    if "invoice_month" in billing.columns:
        rows = rows.where(F.col("invoice_month").cast("string") == F.lit(m))
    return rows


def service_is(name: str) -> Column:
    """Exact match on the service description; NULL never matches."""
    return F.col("service.description") == F.lit(name)


def sku_contains(text: str) -> Column:
    """Case-sensitive substring match on the SKU description, in any service."""
    return F.col("sku.description").contains(text)


def sku_matches(any_of: tuple[str, ...] | list[str], none_of: tuple[str, ...] | list[str] = ()) -> Column:
    """SKU contains at least one of ``any_of`` and none of ``none_of``; NULL is never kept."""
    if not any_of:
        raise ValueError("any_of needs at least one text")
    sku = F.col("sku.description")
    cond = sku.contains(any_of[0])
    for text in any_of[1:]:
        cond = cond | sku.contains(text)
    for text in none_of:
        cond = cond & ~sku.contains(text)
    return cond


def cpu_and_memory() -> Column:
    """Regular (not preemptible) CPU and memory SKUs."""
    return sku_matches(CPU_AND_MEMORY_TEXTS, (PREEMPTIBLE_TEXT,))


def has_label_key(*keys: str, labels: Column | None = None) -> Column:
    """Three-valued flag: some label key is one of ``keys``.

    True on a match whatever the value; false when nothing matches and no key
    is NULL (empty and NULL lists included); NULL when nothing matches and some
    key is NULL. ``labels`` is the label list column (``labels`` by default).
    """
    if not keys:
        raise ValueError("has_label_key needs at least one key")
    col = F.col("labels") if labels is None else labels
    found = F.exists(col, lambda label: label["key"].isin(*keys))
    return F.when(col.isNull(), F.lit(False)).otherwise(found)


def is_gke(labels: Column | None = None) -> Column:
    return has_label_key(*GKE_LABEL_KEYS, labels=labels)


def credit_total() -> Column:
    """Exact sum of a row's own non-NULL credit amounts; 0 for an empty or NULL list."""
    folded = F.aggregate(
        F.col("credits.amount"),
        zero(),
        lambda acc, amount: (acc + F.coalesce(amount.cast(MONEY), zero())).cast(MONEY),
    )
    return F.coalesce(folded, zero())


def label_set() -> Column:
    """The label list as a grouping key: NULL for a NULL or empty list, else the list itself.

    Grouping on the list rather than on its JSON text gives the same groups
    (the JSON form is a one-to-one image of the list) but serialises only one
    value per group instead of one per row.
    """
    return F.when(F.size("labels") > 0, F.col("labels"))


def labels_json(col: Column | str = "labels") -> Column:
    """Compact JSON text of a label list in stored order, NULL fields as null, ``[]`` for none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.to_json(c, {"ignoreNullFields": "false"}), F.lit("[]"))


def gross_cost() -> Column:
    """Rounded exact sum of cost, credits ignored (decimal)."""
    return cents(money_sum("cost"))


def credit_sum() -> Column:
    """Exact sum of the row credit totals of a group (decimal, never NULL)."""
    return F.sum(credit_total())


def net_cost() -> Column:
    """round(S + C, 2): S the exact cost sum (NULL if all costs are NULL), C the credit sum."""
    return cents(money_sum("cost") + credit_sum())


def usage_amount() -> Column:
    """Rounded exact sum of usage in pricing units (decimal)."""
    return cents(usage_sum())


def amount_or_zero(col: Column | str) -> Column:
    return F.coalesce(as_money(col), zero())


def credit_amount() -> Column:
    """After exploding credits: rounded sum of the credit amounts, a missing amount counting as 0."""
    return cents(F.sum(F.coalesce(as_money(F.col("credit.amount")), zero())))


def nonzero_cost(col: str = "total_cost") -> Column:
    """Group filter: the rounded total is not zero (a NULL total is dropped too)."""
    return F.col(col) != 0


def cost_above(min_cost: float = 100, col: str = "total_cost") -> Column:
    """Group filter: the rounded total exceeds ``min_cost`` in its own currency."""
    return F.col(col) > F.lit(min_cost)
