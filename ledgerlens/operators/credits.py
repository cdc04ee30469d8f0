"""Relating a billing row to its own credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_credits(billing: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``credits``, or one row with a NULL credit when the list is empty or NULL.

    Adds ``credit`` (the element, a struct of name and amount) and
    ``credit_index`` (its 1-based position, NULL when the row has no credit).
    Columns named in ``keep`` (all by default) ride along unchanged; listing
    them lets the scan read only what the caller needs.
    """
    cols = [F.col(c) for c in keep] if keep is not None else [F.col(c) for c in billing.columns if c != "credits"]
    exploded = billing.select(*cols, F.posexplode_outer("credits").alias("credit_pos", "credit"))
    return exploded.withColumn("credit_index", (F.col("credit_pos") + 1).cast("int")).drop("credit_pos")


def credit_name_or_blank() -> F.Column:
    """The exploded credit's name, or the empty string when there is none."""
    return F.coalesce(F.col("credit.name"), F.lit(""))
