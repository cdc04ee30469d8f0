"""Reading the billing export and its side tables.

The billing table is the provider's export of cost line items: one row per
charge of one SKU, for one usage interval and one resource, with nested
``service``, ``sku``, ``usage`` and ``invoice`` records and repeated
``labels`` and ``credits``. It is read lazily; nothing here triggers a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

# The export's layout, as stored in the billing table.
BILLING_DDL = (
    "billing_account_id STRING, "
    "service STRUCT<id: STRING, description: STRING>, "
    "sku STRUCT<id: STRING, description: STRING>, "
    "usage_start_time TIMESTAMP, usage_end_time TIMESTAMP, "
    "project STRUCT<id: STRING, name: STRING>, "
    "labels ARRAY<STRUCT<key: STRING, value: STRING>>, "
    "location STRUCT<region: STRING, zone: STRING>, "
    "export_time TIMESTAMP, cost DOUBLE, currency STRING, "
    "usage STRUCT<amount: DOUBLE, unit: STRING, amount_in_pricing_units: DOUBLE, pricing_unit: STRING>, "
    "credits ARRAY<STRUCT<name: STRING, amount: DOUBLE>>, "
    "invoice STRUCT<month: STRING>"
)

# Fields the monthly reports read; a table lacking any of them is rejected up front.
REPORT_FIELDS = (
    "invoice.month",
    "service.description",
    "sku.description",
    "cost",
    "currency",
    "usage.amount_in_pricing_units",
    "usage.pricing_unit",
    "labels.key",
    "labels.value",
    "credits.name",
    "credits.amount",
)


def _has_field(schema: DataType, path: str) -> bool:
    node: DataType = schema
    for part in path.split("."):
        while isinstance(node, ArrayType):
            node = node.elementType
        if not isinstance(node, StructType) or part not in node.fieldNames():
            return False
        node = node[part].dataType
    return True


def missing_fields(df: DataFrame, fields: tuple[str, ...] | list[str] = REPORT_FIELDS) -> list[str]:
    """Dotted field paths (array elements looked through) that ``df`` lacks."""
    return [f for f in fields if not _has_field(df.schema, f)]


def require_fields(df: DataFrame, fields: tuple[str, ...] | list[str] = REPORT_FIELDS) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming every missing field."""
    missing = missing_fields(df, fields)
    if missing:
        raise ValueError("billing table lacks required fields: " + ", ".join(missing))
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_billing(
    spark: SparkSession,
    *,
    table: str | None = None,
    path: str | None = None,
    fields: tuple[str, ...] | list[str] = REPORT_FIELDS,
) -> DataFrame:
    """The billing table, from a catalog table name or from Parquet files.

    Fails early if a field the reports read is missing, rather than when the
    first report runs.
    """
    if (table is None) == (path is None):
        raise ValueError("give exactly one of table= or path=")
    df = spark.table(table) if table is not None else spark.read.parquet(path)
    return require_fields(df, fields)


def load_billing_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``cost_lines`` billing table of a folder of tables."""
    return load_billing(spark, path=table_path(tables_dir, "cost_lines"))
