"""Work tables live in the shared folder for as long as the application."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from ledgerlens import session

KEEP_A_TABLE = """
import sys
from ledgerlens.session import build_session, stored
spark = build_session("local[2]", **{"spark.ui.enabled": "false", "spark.checkpoint.dir": sys.argv[1]})
assert stored(spark.range(5), "numbers").count() == 5
import os
assert [name for name in os.listdir(sys.argv[1]) if name.startswith("numbers")]
spark.stop()
"""


def test_stored_tables_are_deleted_at_the_end(scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(session.__file__)))
    subprocess.run([sys.executable, "-c", KEEP_A_TABLE, scratch], check=True, cwd=root, timeout=300)
    assert [name for name in os.listdir(scratch) if name.startswith("numbers")] == []


def test_a_cluster_needs_a_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "_setting", lambda spark, key: None if key == "spark.checkpoint.dir" else "warehouse")
    assert session.shared_dir(spark) == os.path.join("warehouse", "ledgerlens-work")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(spark)
