"""Each query with reference SQL gives the same rows in Spark as the SQL gives in DuckDB."""

from __future__ import annotations

import os

import pytest

from ledgerlens import jobs
from ledgerlens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duck

# Parameters the jobs use by default, as the SQL files name them.
SQL_PARAMS = {
    "month": jobs.DEFAULT_MONTH,
    "min_cost": 100,
    "limit": 10,
    "k": 10,
    "service": "Cloud Storage",
    "text": "Network",
    "as_of": jobs.DEFAULT_AS_OF,
}


def _params_for(name: str) -> dict:
    return SQL_PARAMS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job = getattr(jobs, name)
    got = job(spark, tables)
    con = duck(tables)
    rel = con.sql(reference_sql(name, **_params_for(name)))
    assert got.columns == [c for c in rel.columns], f"columns {got.columns} != {rel.columns}"
    assert_same_rows(got.collect(), rel.fetchall())
