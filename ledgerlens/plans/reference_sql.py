"""Reference SQL for DuckDB that states what a query returns, used to test the Spark plans.

Each ``<query>.sql`` file beside this module is one SELECT over the tables
registered as views under their own names (``cost_lines``, ``sku_catalog``,
...). Parameters are written ``@name`` and filled in by ``reference_sql``.
"""

from __future__ import annotations

from importlib import resources
from string import Template


class _SqlTemplate(Template):
    delimiter = "@"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    root = resources.files(__package__)
    return sorted(p.name[: -len(".sql")] for p in root.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, **params: object) -> str:
    """The reference SQL of query ``name`` with its ``@`` parameters filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _SqlTemplate(text).substitute({k: str(v) for k, v in params.items()})
