"""Exact money arithmetic.

Costs, credits and usage arrive as doubles. A sum of doubles depends on the
order of addition, and so on how the data happens to be partitioned. Every
sum here is taken over decimals instead: each value is cast to ``MONEY``
(fifteen fractional digits, twelve integral ones), summed exactly, rounded half
away from zero to two places and only then turned back into a double.

Usage reaches far larger numbers than money (bytes, requests), and a usage sum
is never added to another sum. It has the wider type ``USAGE``, which keeps as
many fractional digits and overflows only when a total has over 23 integral ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(27, 15)
USAGE = DecimalType(38, 15)


def zero() -> Column:
    """The decimal zero of the money type."""
    return F.lit(0).cast(MONEY)


def as_money(col: Column | str) -> Column:
    """Cast a double amount to the exact money type (NaN and infinity give NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of an amount; NULLs are skipped and an all-NULL group gives NULL."""
    return F.sum(as_money(col))


def money_sum_or_zero(col: Column | str) -> Column:
    """Exact sum of an amount that is 0 rather than NULL for a group without values."""
    return F.coalesce(money_sum(col), zero())


def usage_sum(col: Column | str = "usage.amount_in_pricing_units") -> Column:
    """Exact sum of a usage amount; NULLs are skipped and an all-NULL group gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(USAGE))


def cents(col: Column) -> Column:
    """Round an exact amount half away from zero to two places, still as a decimal."""
    return F.round(col, 2)


def to_double(col: Column) -> Column:
    """The output form of an amount."""
    return col.cast("double")


def rounded(col: Column) -> Column:
    """Round an exact amount to cents and return it as a double."""
    return to_double(cents(col))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, to_double(numerator) / to_double(denominator))
