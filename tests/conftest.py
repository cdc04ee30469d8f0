"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from ledgerlens.session import SESSION_CONF, ensure_checkpoint_dir
from ledgerlens.sources.billing import BILLING_DDL


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


@pytest.fixture
def bill(spark):
    """Makes a billing table of the given rows, each filled up with plain values."""

    def make(*rows: dict):
        plain = {
            "billing_account_id": "A",
            "service": ("s", "Compute Engine"),
            "sku": ("k", "Core"),
            "usage_start_time": datetime(2025, 6, 10),
            "usage_end_time": datetime(2025, 6, 10, 1),
            "project": ("p", "P"),
            "labels": [],
            "location": (None, None),
            "export_time": datetime(2025, 6, 11),
            "cost": 1.0,
            "currency": "USD",
            "usage": (1.0, "h", 1.0, "hour"),
            "credits": [],
            "invoice": ("202506",),
        }
        return spark.createDataFrame([tuple((plain | row).values()) for row in rows], BILLING_DDL)

    return make
