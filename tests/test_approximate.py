"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.billing import labels_json
from ledgerlens.plans import analytics
from ledgerlens.sources.billing import load_billing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def billing(request, spark, data_root):
    return load_billing(spark, path=os.path.join(data_root, request.param, "cost_lines.parquet"))


def _flat(billing):
    return billing.select(
        F.col("invoice.month").alias("m"),
        F.col("service.description").alias("service"),
        F.col("sku.description").alias("sku"),
        labels_json(F.when(F.size("labels") > 0, F.col("labels"))).alias("labels"),
        "currency",
        "cost",
    ).collect()


def test_distinct_resources_within_five_percent(billing):
    rows = defaultdict(int)
    resources = defaultdict(set)
    for r in _flat(billing):
        rows[(r.m, r.service)] += 1
        resources[(r.m, r.service)].add((r.sku, r.labels, r.currency))
    got = analytics.approx_distinct_resources(billing).collect()
    assert len(got) == len(rows)
    for r in got:
        exact = len(resources[(r.invoice_month, r.service)])
        assert r.rows == rows[(r.invoice_month, r.service)]
        assert abs(r.resources - exact) <= 0.05 * exact


def test_quantiles_within_rank_tolerance(billing):
    costs = defaultdict(list)
    for r in _flat(billing):
        if r.cost is not None:
            costs[(r.sku, r.currency)].append(r.cost)
    got = analytics.approx_line_cost_quantiles(billing).collect()
    assert len(got) == len(costs)
    for r in got:
        values = sorted(costs[(r.sku, r.currency)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.sku, q)


def test_top_label_sets_cover_the_frequent_and_skip_the_rare(billing):
    per_month = defaultdict(lambda: defaultdict(int))
    for r in _flat(billing):
        per_month[r.m][r.labels] += 1
    got = defaultdict(dict)
    for r in analytics.approx_top_label_sets(billing).collect():
        got[r.invoice_month][r.labels] = r.approx_rows
    for m, counts in per_month.items():
        n = sum(counts.values())
        for labels, c in counts.items():
            if c >= 0.02 * n:
                assert labels in got[m]
            if c < 0.01 * n:
                assert labels not in got[m]
            if labels in got[m]:
                assert abs(got[m][labels] - c) <= 0.005 * n
