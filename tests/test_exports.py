"""Export-line checks, ingest, redelivery merge and file summary against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from ledgerlens.plans import exports
from tests.compare import assert_same_rows

REQUIRED = [
    ("billing_account_id",),
    ("service", "description"),
    ("sku", "description"),
    ("usage_start_time",),
    ("usage_end_time",),
    ("export_time",),
    ("currency",),
    ("invoice", "month"),
]
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")
MONTH_RE = re.compile(r"^[0-9]{4}(0[1-9]|1[0-2])$")


def _dig(obj, path):
    for part in path:
        if not isinstance(obj, dict) or part not in obj:
            return None
        obj = obj[part]
    return obj


def _valid_time(text):
    if not isinstance(text, str) or not TIME_RE.match(text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return False
    return True


def reason_of(record):
    if record is None or re.sub(r"[ \t\n\r\f\v]+", "", record) == "":
        return "empty"
    try:
        obj = json.loads(record)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    values = [_dig(obj, p) for p in REQUIRED]
    if any(v is None for v in values):
        return "missing_field"
    cost = obj.get("cost")
    if (
        any(not isinstance(v, str) for v in values)
        or (cost is not None and (isinstance(cost, bool) or not isinstance(cost, (int, float))))
        or any(obj.get(k) is not None and not isinstance(obj.get(k), list) for k in ("labels", "credits"))
    ):
        return "bad_type"
    if not MONTH_RE.match(obj["invoice"]["month"]):
        return "bad_month"
    if not all(_valid_time(obj[k]) for k in ("usage_start_time", "usage_end_time", "export_time")):
        return "bad_time"
    return None


def _latest(rows):
    best = {}
    for r in rows:
        key = (r.file_name, r.line_no)
        if key not in best or r.received_at > best[key].received_at:
            best[key] = r
    return best


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records(request, spark, data_root):
    return spark.read.parquet(os.path.join(data_root, request.param, "export_records.parquet"))


def test_quarantine_matches_plain_reading(records):
    latest = _latest(records.collect())
    expected = [
        (r.file_name, r.line_no, r.received_at, reason_of(r.record), r.record)
        for r in latest.values()
        if reason_of(r.record) is not None
    ]
    got = exports.quarantine_export_records(records).collect()
    assert_same_rows(got, expected)


def test_ingest_keeps_exactly_the_good_latest_lines(records):
    latest = _latest(records.collect())
    good = {k: json.loads(r.record) for k, r in latest.items() if reason_of(r.record) is None}
    got = exports.ingest_export_records(records).collect()
    assert len(got) == len(good)
    for row in got:
        obj = good[(row.file_name, row.line_no)]
        assert row.billing_account_id == obj["billing_account_id"]
        assert row.sku.description == obj["sku"]["description"]
        assert row.cost == (None if obj.get("cost") is None else float(obj["cost"]))
        labels = obj.get("labels")
        assert (None if row.labels is None else [(l.key, l.value) for l in row.labels]) == (
            None if labels is None else [(l.get("key"), l.get("value")) for l in labels]
        )
        assert row.invoice.month == obj["invoice"]["month"]
        assert row.export_time == dt.datetime.strptime(obj["export_time"], "%Y-%m-%dT%H:%M:%SZ")


def test_merge_matches_plain_reading(records):
    by_key = defaultdict(list)
    for r in records.collect():
        by_key[(r.file_name, r.line_no)].append(r)
    expected = []
    for (f, n), rs in by_key.items():
        rs.sort(key=lambda r: r.received_at)
        expected.append((f, n, rs[-1].received_at, rs[-1].record, len({r.received_at for r in rs}), rs[-1].record != rs[0].record))
    assert_same_rows(exports.merge_export_redeliveries(records).collect(), expected)


def test_merge_is_idempotent_and_order_free(records):
    first_half = records.where("line_no % 2 = 0")
    second_half = records.where("line_no % 2 = 1")
    state = exports.merge_deliveries(None, second_half)
    state = exports.merge_deliveries(state, first_half)
    state = exports.merge_deliveries(state, first_half)
    once = exports.merge_export_redeliveries(records).collect()
    assert_same_rows(exports.line_table(state).collect(), once)


def test_file_summary_matches_plain_reading(records):
    files = defaultdict(list)
    for r in records.collect():
        files[r.file_name].append(r)
    expected = []
    for f, rs in files.items():
        times = sorted({r.received_at for r in rs})
        first = {r.line_no: r.record for r in rs if r.received_at == times[0]}
        last = {r.line_no: r.record for r in rs if r.received_at == times[-1]}
        changed = sum(1 for n in set(first) | set(last) if first.get(n, object()) != last.get(n, object()))
        invalid = sum(1 for rec in last.values() if reason_of(rec) is not None)
        expected.append((f, len(times), times[0], times[-1], len(last), invalid, changed))
    assert_same_rows(exports.export_file_summary(records).collect(), expected)


def test_odd_lines_get_the_first_failing_reason(spark):
    # Made-up export lines, each broken in one way.
    good = {
        "billing_account_id": "A",
        "service": {"id": "s", "description": "Compute Engine"},
        "sku": {"id": "k", "description": "N1 Core"},
        "usage_start_time": "2025-01-01T00:00:00Z",
        "usage_end_time": "2025-01-01T01:00:00Z",
        "export_time": "2025-01-01T05:00:00Z",
        "cost": 1.5,
        "currency": "USD",
        "invoice": {"month": "202501"},
    }

    def variant(**changes):
        obj = json.loads(json.dumps(good))
        for k, v in changes.items():
            if v is ...:
                obj.pop(k)
            else:
                obj[k] = v
        return json.dumps(obj)

    cases = [
        (good_line := json.dumps(good), None),
        ("   ", "empty"),
        (good_line[:40], "not_json"),
        (good_line + " trailing", "not_json"),
        (good_line + good_line, "not_json"),
        ("[1, 2]", "not_json"),
        (variant(currency=...), "missing_field"),
        (variant(invoice={"month": None}), "missing_field"),
        (variant(cost="1.5"), "bad_type"),
        (variant(currency=7), "bad_type"),
        (variant(labels={"key": "x"}), "bad_type"),
        (variant(invoice={"month": "2025-07"}), "bad_month"),
        (variant(invoice={"month": "202513"}), "bad_month"),
        (variant(export_time="2025-01-01 05:00:00"), "bad_time"),
        (variant(export_time="2025-02-30T05:00:00Z"), "bad_time"),
        (variant(cost=None, extra_field="kept out"), None),
    ]
    ts = dt.datetime(2025, 1, 2)
    rows = [("f.jsonl", i + 1, ts, rec) for i, (rec, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, record string")
    got = {r.line_no: r.reason for r in exports.quarantine_export_records(df).collect()}
    for i, (_, reason) in enumerate(cases):
        assert got.get(i + 1) == reason, (i, cases[i])
    ingested = exports.ingest_export_records(df).collect()
    assert sorted(r.line_no for r in ingested) == [1, len(cases)]
