"""Distinct resources from merged sketches, and price periods, against exact counts and hand-worked prices."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.billing import labels_json
from ledgerlens.plans import history
from ledgerlens.sources.billing import load_billing


def test_merged_sketches_are_close_to_exact_counts(spark, data_root):
    billing = load_billing(spark, path=os.path.join(data_root, "odd", "cost_lines.parquet"))
    labels = labels_json(F.when(F.size("labels") > 0, F.col("labels")))
    exact = defaultdict(set)
    for month, service, *resource in billing.select("invoice.month", "service.description", "sku.description", labels, "currency").distinct().collect():
        exact[service, int(month[:4]) * 12 + int(month[4:])].add(tuple(resource))
    found = history.distinct_resources(history.resource_sketches(billing)).collect()
    assert len(found) == 3 * len(exact)
    for row in found:
        last = int(row.last_month[:4]) * 12 + int(row.last_month[4:])
        union = set().union(*[exact.get((row.service, last - back), set()) for back in range(row.months)])
        assert row.resources == pytest.approx(len(union), rel=0.04, abs=1), row


def test_price_periods_ignore_refunds_and_rounding(bill):
    def used(day, cost, amount, **more):
        return {"usage_start_time": datetime(2025, 6, day), "cost": cost, "usage": (amount, "h", amount, "hour"), **more}

    rows = bill(
        used(1, 2.0, 1.0),
        used(2, 4.0, 2.0),
        used(2, -3.0, 0.0),
        used(3, 0.000002, 0.0000013),
        used(5, 3.0, 1.0),
        used(9, 6.03, 2.0),
        used(9, 0.0, 7.0),
        used(9, 1.0, 1.0, currency="EUR"),
    )
    found = {(r.currency, r.first_day.day): (r.last_day, round(r.unit_price, 3), r.change and round(r.change, 3)) for r in history.price_periods(rows).collect()}
    assert found == {
        ("USD", 1): (date(2025, 6, 3), 2.0, None),
        ("USD", 5): (date(2025, 6, 9), 3.01, 0.505),
        ("EUR", 9): (date(2025, 6, 9), 1.0, None),
    }
