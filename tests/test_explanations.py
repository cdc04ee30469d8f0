"""Causes of a change in cost, and misspelt labels, on small made-up bills."""

from __future__ import annotations

import os
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import changes, spelling
from ledgerlens.sources.billing import load_billing


def test_the_most_specific_cause_is_named(bill):
    """Of a rise of 100, one project's labelled storage makes 60; account-level charges make 40 but have no project to name."""
    before = {"invoice": ("202505",), "cost": 10.0}
    rows = bill(
        before,
        {"cost": 10.0},
        {"cost": 60.0, "service": ("s", "Storage"), "labels": [("team", "a"), ("team", "a"), (None, "b")], "location": ("east", None)},
        {"cost": 50.0, "credits": [("c", -10.0)], "project": None, "service": ("s", None)},
        {"cost": 5.0, "currency": "EUR"},
        {**before, "cost": 5.0, "currency": "EUR"},
    )
    found = [tuple(row) for row in changes.explain_cost_change(rows, "202506").collect()]
    assert found == [("USD", "Storage", "p", "east", "team", "a", 0.0, 60.0, 60.0, 0.6)]
    with pytest.raises(ValueError):
        changes.explain_cost_change(rows, "2025-06")


def test_the_month_before_january_is_december():
    assert (changes.month_before("202501"), changes.month_before("202512")) == ("202412", "202511")


def _edits(a: str, b: str) -> bool:
    """One inserted, removed or replaced character turns one text into the other."""
    short, long = sorted((a, b), key=len)
    cut = {long[:i] + long[i + 1 :] for i in range(len(long))}
    return short in cut if len(short) < len(long) else sum(x != y for x, y in zip(a, b, strict=True)) == 1 if len(a) == len(b) else False


def _plain_suggestions(labels: list[tuple[str, str, int]]) -> set[tuple]:
    uses: dict[tuple, int] = {}
    for key, value, count in labels:
        own = (key.strip().lower(), value)
        uses[own] = uses.get(own, 0) + count
    group = {value: {value} for value in uses}
    for a, b in combinations(uses, 2):
        x, y = a[1].strip().lower(), b[1].strip().lower()
        close = min(len(x), len(y)) >= 5 and re.findall("[0-9]", x) == re.findall("[0-9]", y) and abs(len(x) - len(y)) < 2 and _edits(x, y)
        if a[0] == b[0] and (x == y or close) and group[a] is not group[b]:
            group[a] |= group[b]
            for value in group[b]:
                group[value] = group[a]
    return {(key, value, uses[key, value], min(own, key=lambda other: (-uses[other], other[1]))[1], len(own)) for (key, value), own in group.items() if len(own) > 1}


def test_misspelt_values_match_all_pairs(bill):
    values = ["production", "Production ", "prodution", "produktion", "produktio", "web-1", "web-2", "web1-", "wep-1", "abcd", "abce", " Größe", "grösse", "größé", "größen", "größens", "", " ", "naïve", "naive"]
    labels = [(key, value, 1 + place % 3) for place, value in enumerate(values) for key in ("env", " Env")] + [("other", "prodution", 9)]
    rows = bill(*[{"labels": [(key, value)] * count} for key, value, count in labels], {"labels": None}, {"labels": [(None, "production"), ("env", None)]})
    assert {tuple(row) for row in spelling.misspelt_label_values(rows).collect()} == _plain_suggestions(labels)


def test_misspelt_values_of_a_whole_bill(spark, data_root):
    billing = load_billing(spark, path=os.path.join(data_root, "odd", "cost_lines.parquet"))
    counted = billing.select(F.inline("labels")).where("key IS NOT NULL AND value IS NOT NULL").groupBy("key", "value").count().collect()
    found = {tuple(row) for row in spelling.misspelt_label_values(billing).collect()}
    assert found == _plain_suggestions([tuple(row) for row in counted]) and found
