"""Raw export files: one row per delivered line, parsed into billing rows.

The provider delivers the billing export as JSON-lines files. A file may be
delivered again later with corrections; lines may be blank, cut short, or
carry the wrong types. This module checks each line and parses the good ones
into the billing layout, all with Spark's own JSON (VARIANT) functions so no
line passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a line cannot become a billing row, in the order they are checked.
REASONS = ("empty", "not_json", "missing_field", "bad_type", "bad_month", "bad_time")

# JSON paths that must be present and non-null, as text.
REQUIRED_TEXT = (
    "$.billing_account_id",
    "$.service.description",
    "$.sku.description",
    "$.usage_start_time",
    "$.usage_end_time",
    "$.export_time",
    "$.currency",
    "$.invoice.month",
)
TIME_FIELDS = ("$.usage_start_time", "$.usage_end_time", "$.export_time")
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# The trailing Z is read as the zero offset, so parsing does not depend on the session time zone.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _get(obj: Column, path: str) -> Column:
    return F.call_function("variant_get", obj, F.lit(path))


def _type(obj: Column, path: str) -> Column:
    return F.call_function("schema_of_variant", _get(obj, path))


def _typed(obj: Column, path: str, ddl: str) -> Column:
    return F.call_function("try_variant_get", obj, F.lit(path), F.lit(ddl))


def _is_number(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def _array_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID") | t.startswith("ARRAY")


def parsed_object(record: Column) -> Column:
    """The record as a VARIANT object, or NULL unless it is exactly one JSON object.

    The line is wrapped as ``[line,"digest of the line"]`` before parsing: one
    object then gives an array of two that ends in the digest. Text after the
    object can't imitate that, since it would have to hold its own digest.
    """
    digest = F.sha2(record, 256)
    wrapped = F.call_function("try_parse_json", F.concat(F.lit("["), record, F.lit(',"'), digest, F.lit('"]')))
    first = _get(wrapped, "$[0]")
    ok = (
        F.call_function("schema_of_variant", first).startswith("OBJECT")
        & (_typed(wrapped, "$[1]", "string") == digest)
        & _get(wrapped, "$[2]").isNull()
    )
    return F.when(ok, first)


def _field_types(obj: Column) -> list[Column]:
    """One type name per checked field: NULL when absent, ``VOID`` for JSON null."""
    cols = [_type(obj, path).alias(f"_t{i}") for i, path in enumerate(REQUIRED_TEXT)]
    cols += [_type(obj, "$.cost").alias("_t_cost"), _type(obj, "$.labels").alias("_t_labels"), _type(obj, "$.credits").alias("_t_credits")]
    cols += [_typed(obj, "$.invoice.month", "string").alias("_month")]
    cols += [_typed(obj, path, "string").alias(f"_time{i}") for i, path in enumerate(TIME_FIELDS)]
    return cols


def _reason_from_types() -> Column:
    record = F.col("record")
    blank = record.isNull() | (F.regexp_replace(record, r"\s+", "") == "")
    required = F.array(*[F.col(f"_t{i}") for i in range(len(REQUIRED_TEXT))])
    missing = F.exists(required, lambda t: t.isNull() | (t == "VOID"))
    wrong = F.exists(required, lambda t: t != "STRING")
    cost_t = F.col("_t_cost")
    wrong = wrong | ~(cost_t.isNull() | (cost_t == "VOID") | _is_number(cost_t))
    lists = F.array(F.col("_t_labels"), F.col("_t_credits"))
    wrong = wrong | F.exists(lists, lambda t: ~_array_or_null(t))
    bad_month = ~F.col("_month").rlike(MONTH_PATTERN)
    times = F.array(*[F.col(f"_time{i}") for i in range(len(TIME_FIELDS))])
    bad_time = F.exists(
        times, lambda text: ~text.rlike(TIME_PATTERN) | F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNull()
    )
    return (
        F.when(blank, F.lit("empty"))
        .when(F.col("_obj").isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("bad_type"))
        .when(bad_month, F.lit("bad_month"))
        .when(bad_time, F.lit("bad_time"))
    )


def _time(obj: Column, path: str) -> Column:
    return F.try_to_timestamp(_typed(obj, path, "string"), F.lit(TIME_FORMAT))


def billing_columns(obj: Column) -> list[Column]:
    """The fields of a good line in the billing table's layout and types."""
    return [
        _typed(obj, "$.billing_account_id", "string").alias("billing_account_id"),
        _typed(obj, "$.service", "struct<id:string,description:string>").alias("service"),
        _typed(obj, "$.sku", "struct<id:string,description:string>").alias("sku"),
        _time(obj, "$.usage_start_time").alias("usage_start_time"),
        _time(obj, "$.usage_end_time").alias("usage_end_time"),
        _typed(obj, "$.project", "struct<id:string,name:string>").alias("project"),
        _typed(obj, "$.labels", "array<struct<key:string,value:string>>").alias("labels"),
        _typed(obj, "$.location", "struct<region:string,zone:string>").alias("location"),
        _time(obj, "$.export_time").alias("export_time"),
        _typed(obj, "$.cost", "double").alias("cost"),
        _typed(obj, "$.currency", "string").alias("currency"),
        _typed(
            obj, "$.usage", "struct<amount:double,unit:string,amount_in_pricing_units:double,pricing_unit:string>"
        ).alias("usage"),
        _typed(obj, "$.credits", "array<struct<name:string,amount:double>>").alias("credits"),
        _typed(obj, "$.invoice", "struct<month:string>").alias("invoice"),
    ]


def latest_checked(records: DataFrame, with_billing: bool = False) -> DataFrame:
    """The latest delivery of each line with its ``reason`` (NULL for a good line).

    Lines are first hash-partitioned by (file_name, line_no): the JSON checks
    then run in parallel after that one shuffle, however the input files are
    split, and choosing the latest delivery per line needs no second shuffle.
    Checking before choosing also keeps ``reason`` an aggregate output, so a
    later filter on it cannot be pushed down and inlined into the per-field
    JSON lookups (which would parse each line once per field).

    With ``with_billing`` the good lines' fields are parsed in the same pass
    and returned as the struct ``billing`` (NULL for bad lines).
    """
    spread = records.repartition("file_name", "line_no")
    checked = checked_lines(spread)
    parts = ["received_at", "record", "reason"]
    if with_billing:
        fields = F.struct(*billing_columns(F.col("_obj")))
        checked = checked.withColumn("billing", F.when(F.col("reason").isNull(), fields))
        parts.append("billing")
    latest = checked.drop("_obj").groupBy("file_name", "line_no").agg(F.max(F.struct(*parts)).alias("_last"))
    return latest.select("file_name", "line_no", *[F.col(f"_last.{p}").alias(p) for p in parts])


def checked_lines(records: DataFrame) -> DataFrame:
    """Lines with their parsed object (``_obj``) and the first failing check (``reason``, NULL if good).

    The record is parsed once; the type of each checked field is read once
    into its own column, and the reason is derived from those columns.
    """
    base = records.columns
    with_obj = records.withColumn("_obj", parsed_object(F.col("record")))
    typed = with_obj.select(*base, "_obj", *_field_types(F.col("_obj")))
    checked = typed.withColumn("reason", _reason_from_types())
    return checked.select(*base, "_obj", "reason")
