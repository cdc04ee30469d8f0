"""Hand-worked cases for exact money, stored reports, repeats, chargeback, savings and expiring credits."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import analytics, blocks
from ledgerlens.sources.exports import parsed_object
from ledgerlens.streaming import updates


def test_small_list_prices_are_not_cut(bill, spark):
    catalog = spark.createDataFrame([("k", 4e-7)], "sku_id string, list_price_usd double")
    row = analytics.list_price_deviation(bill({"cost": 400.0, "usage": (1e9, "b", 1e9, "b")}), catalog).first()
    assert (row.list_cost, row.ratio) == (400.0, 1.0)


def test_text_after_a_json_object_is_rejected(spark):
    lines = ['{"a":1}', '{"a":1},0] trailing', '{"a":1}{"b":2}', '{"a":1},2', "[1]", " {} "]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([(line,) for line in [*lines, '{"a":1,"a":2}']], "record string")
    assert [r[0] for r in rows.select(parsed_object(F.col("record")).isNotNull()).collect()] == [True, False, False, False, False, True, True]


def test_a_repeated_batch_replaces_what_it_wrote(spark, scratch):
    """Also when the first attempt stopped after writing other parts."""
    schema = "n int, month string"
    updates.write_batch(spark.createDataFrame([(1, "202501"), (2, "202502")], schema), scratch, 0, "month")
    updates.write_batch(spark.createDataFrame([(3, "202502")], schema), scratch, 0, "month")
    updates.write_batch(spark.createDataFrame([(4, "202503")], schema), scratch, 1, "month")
    rows = updates.read_batches(spark, scratch, schema)
    assert sorted(map(tuple, rows.collect())) == [(3, "202502", 0), (4, "202503", 1)]
    assert updates.read_batches(spark, scratch + "/none", schema).count() == 0


def test_large_list_prices_are_kept(bill, spark):
    catalog = spark.createDataFrame([("k", 2.5e6)], "sku_id string, list_price_usd double")
    row = analytics.list_price_deviation(bill({"cost": 5e6, "usage": (3.0, "b", 3.0, "b")}), catalog).first()
    assert (row.list_cost, row.ratio) == (7.5e6, 5e6 / 7.5e6)
