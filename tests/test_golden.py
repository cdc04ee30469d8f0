"""The seven reports on hand-written rows, against results worked out by hand."""

from __future__ import annotations

import pytest

from ledgerlens.plans import blocks, display
from tests.edge_rows import JSON, billing_frame

M = "202401"


@pytest.fixture(scope="module")
def billing(spark):
    return billing_frame(spark)


def test_label_text(spark):
    df = spark.createDataFrame([(JSON["L1"],), (JSON["LY"],), ("[]",)], "labels string")
    got = [r[0] for r in df.select(display.labels_text("labels")).collect()]
    assert got == ["team: web\nenv: prod\n", "team: null\n", ""]


def test_display_columns(billing):
    rows = {(r.labels, r.credit_name): r for r in display.report_display_columns(billing, M).collect()}
    promo = rows[(JSON["L1"], "Promo")]
    assert promo.cost_text == "200 USD"
    assert promo.usage_text == "10 hours"
    assert promo.credit_text == "Promo\n-20 USD"
    assert promo.cost_after_credit_text == "180.00 USD"
    assert rows[(JSON["L2"], "")].credit_text == "\n0 USD"


def test_number_text(spark):
    df = spark.createDataFrame([(150.0,), (100.5,), (-4.0,), (0.0,), (1234567.89,), (100.0,)], "x double")
    assert [r[0] for r in df.select(display.number_text("x")).collect()] == ["150", "100.5", "-4", "0", "1234567.89", "100"]


def test_exploded_credits_gives_max_one_or_count(billing):
    rows = blocks.exploded_credits(billing, M).collect()
    assert len(rows) == 2 + 2 + 1 + 1 + 1 + 1 + 1 + 1 + 1 + 1 + 1 + 1 + 1


def test_missing_field_fails_early(spark):
    from ledgerlens.sources.billing import require_fields

    df = billing_frame(spark).drop("credits")
    with pytest.raises(ValueError, match="credits"):
        require_fields(df)
