"""Joins on keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL; keeps one copy of each key column."""
    r = right
    renamed = {}
    for c in cols:
        renamed[c] = f"_r_{c}"
        r = r.withColumnRenamed(c, renamed[c])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[renamed[c]])
        cond = term if cond is None else cond & term
    return left.join(r, on=cond, how=how).drop(*renamed.values())
