"""Operators on small made-up tables, against plain-Python answers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.money import as_money
from ledgerlens.operators import  first_crossing, null_safe_join
from tests.compare import assert_same_rows

T0 = dt.datetime(2025, 3, 1, 0, 0)


def _minutes(m):
    return T0 + dt.timedelta(minutes=m)


def test_first_crossing_cases(spark):
    rows = [
        ("A", _minutes(0), 60.0),
        ("A", _minutes(5), 50.0),
        ("A", _minutes(10), -30.0),
        ("A", _minutes(15), 40.0),
        ("B", _minutes(0), 80.0),
        ("B", _minutes(0), 30.0),
        ("C", _minutes(0), None),
        ("C", _minutes(1), 150.0),
        ("D", _minutes(0), 50.0),
        ("D", _minutes(1), 49.0),
        (None, _minutes(2), 101.0),
    ]
    # One long series that crosses several hour blocks after it starts.
    rows += [("E", _minutes(m), 1.0) for m in range(300)]
    df = spark.createDataFrame(rows, "k string, t timestamp, amount double").withColumn("amount", as_money("amount"))
    got = first_crossing(df, ["k"], "t", "amount", 100).select("k", "crossed_at", F.col("total_at_crossing").cast("double")).collect()
    expected = [
        ("A", _minutes(5), 110.0),
        ("B", _minutes(0), 110.0),
        ("C", _minutes(1), 150.0),
        (None, _minutes(2), 101.0),
        ("E", _minutes(100), 101.0),
    ]
    assert_same_rows(got, expected)


def test_first_crossing_of_summed_rows_is_the_same(spark):
    """Rows that share a time enter together, summed or not."""
    df = spark.createDataFrame([(None, 1, 60.0), (None, 1, 60.0), (None, 2, 1.0), ("a", 2, 99.0), ("a", None, 50.0), ("a", 3, None), ("b", 5, 101.0), ("b", 5, -50.0)], "k string, t int, v double").withColumn("amount", as_money("v"))
    found = [first_crossing(df, ["k"], "t", "amount", 100, summed=summed).withColumn("total_at_crossing", F.col("total_at_crossing").cast("double")).collect() for summed in (False, True)]
    assert [list(map(tuple, rows)) for rows in found] == [[(None, 1, 120.0)]] * 2


def test_first_crossing_with_carried_totals(spark):
    df = spark.createDataFrame([("A", _minutes(0), 30.0), ("B", _minutes(0), 30.0)], "k string, t timestamp, amount double")
    df = df.withColumn("amount", as_money("amount"))
    start = spark.createDataFrame([("A", 80.0), ("B", -500.0)], "k string, _start double").withColumn("_start", as_money("_start"))
    got = first_crossing(df, ["k"], "t", "amount", 100, start=start).select("k", F.col("total_at_crossing").cast("double")).collect()
    assert_same_rows(got, [("A", 110.0)])


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, y int")
    got = null_safe_join(left, right, ["k"]).select("k", "x", "y").collect()
    assert_same_rows(got, [("a", 1, 10), (None, 2, 20)])


def test_exact_money_does_not_drift(spark):
    values = [0.1] * 10 + [0.2] * 5 + [1.005]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    total = df.agg(F.round(F.sum(as_money("v")), 2).cast("double")).first()[0]
    assert total == float((sum(Decimal(repr(v)) for v in values)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))
