"""Running the seven monthly reports on request, and backfilling them for every month.

Requests name a dataset, a table and a month. Each is checked before any
billing data is read: names must be plain identifiers, the month a valid
``YYYYMM`` (or NULL for the current UTC month), and the table one that
exists. The runnable months are then reported together, one pass per report
over just those months, however many requests ask for each month.

Each report is stored in a table of its own, ``<output_root>/<report>``,
partitioned by ``invoice_month``. A run replaces the partitions of its months
and no others. Besides the report's rows, a partition holds one row with
``is_row`` false: it shows that the month was run, also when its report is
empty, so an interrupted backfill knows which months are left.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.billing import current_month, invoice_month, is_valid_month
from ledgerlens.plans.reports import REPORTS, cost_rollup, month_rows, reports_by_month
from ledgerlens.session import stored
from ledgerlens.sources.billing import BILLING_DDL

# Short count-column names of the seven reports, in report order.
COUNT_COLUMNS = {
    "cost_by_service": "n_service",
    "compute_costs": "n_compute",
    "storage_top_costs": "n_storage",
    "gke_cost_split": "n_gke",
    "network_costs": "n_network",
    "preemptible_costs": "n_preemptible",
    "non_preemptible_costs": "n_non_preemptible",
}

# Plain identifiers only (Java regex; \z so a trailing newline does not slip through).
_NAME = r"^[A-Za-z0-9_]+\z"


def request_status(requests: DataFrame, dataset: str, table: str, now_month: str | None = None) -> DataFrame:
    """Each request with its ``status`` and, when runnable, its ``run_month``."""
    month = F.col("month")
    good_names = F.coalesce(F.col("dataset").rlike(_NAME) & F.col("table_name").rlike(_NAME), F.lit(False))
    good_month = month.isNull() | F.coalesce(is_valid_month(month), F.lit(False))
    known = (F.col("dataset") == F.lit(dataset)) & (F.col("table_name") == F.lit(table))
    status = (
        F.when(~good_names, F.lit("bad_name"))
        .when(~good_month, F.lit("bad_month"))
        .when(~F.coalesce(known, F.lit(False)), F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    now = now_month or current_month()
    checked = requests.withColumn("status", status)
    run_month = F.when(F.col("status") == "ok", F.coalesce(month, F.lit(now)))
    return checked.withColumn("run_month", run_month)


def row_counts(reports: dict[str, DataFrame], months: Sequence[str]) -> DataFrame:
    """``row_count`` of every report for every one of ``months``, 0 when it has no rows."""
    spark = next(iter(reports.values())).sparkSession
    found = None
    for name, report in reports.items():
        rows = report.select("invoice_month", F.lit(name).alias("report"))
        found = rows if found is None else found.unionAll(rows)
    counted = found.groupBy("invoice_month", "report").agg(F.count("*").alias("row_count"))
    every = spark.createDataFrame([(month, name) for month in months for name in reports], "invoice_month string, report string")
    return every.join(counted, ["invoice_month", "report"], "left").fillna(0, "row_count")


def run_report_requests(
    requests: DataFrame,
    billing: DataFrame,
    *,
    dataset: str = "billing",
    table: str = "cost_lines",
    now_month: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Check every request, run the seven reports once per runnable month, and count their rows.

    With ``output_root`` each report's rows are also stored in their own
    table, partitioned by month; a rerun of a month replaces that month.
    """
    checked = request_status(requests, dataset, table, now_month)
    months = sorted(row.run_month for row in checked.where("run_month IS NOT NULL").select("run_month").distinct().collect())
    counts = row_counts(_run(billing, months, output_root), months)
    columns = [F.max(F.when(F.col("report") == name, F.col("row_count"))).alias(column) for name, column in COUNT_COLUMNS.items()]
    by_month = counts.groupBy(F.col("invoice_month").alias("run_month")).agg(*columns)
    return checked.join(by_month, "run_month", "left").select("request_id", "status", "run_month", *COUNT_COLUMNS.values())


def _run(billing: DataFrame, months: Sequence[str], output_root: str | None) -> dict[str, DataFrame]:
    """The reports of some months, stored first if there is somewhere to store them."""
    if output_root is None:
        return reports_by_month(billing, months)
    run_months(billing, output_root, months)
    return read_reports(billing.sparkSession, output_root, months)


def run_months(billing: DataFrame, output_root: str, months: Sequence[str]) -> None:
    """Run the seven reports for some months and store them.

    The months' rows are rolled up and stored once; six reports are made from
    that.
    """
    if months:
        rollup = stored(cost_rollup(month_rows(billing, months)), "cost-rollup")
        store_reports(reports_by_month(billing, months, rollup), output_root, months)


def store_reports(reports: dict[str, DataFrame], output_root: str, months: Sequence[str]) -> None:
    """Replace the stored rows of ``months`` in each report's table; other months keep theirs.

    The reports are written at the same time, since each alone is too small to
    keep a cluster busy.
    """
    spark = next(iter(reports.values())).sparkSession
    run = spark.createDataFrame([(month, False) for month in months], "invoice_month string, is_row boolean")

    def store(name: str) -> None:
        rows = reports[name].withColumn("is_row", F.lit(True)).unionByName(run, allowMissingColumns=True)
        writer = rows.repartition("invoice_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("invoice_month").parquet(os.path.join(output_root, name))

    with ThreadPoolExecutor(len(reports)) as pool:
        list(pool.map(store, reports))


def _stored(spark: SparkSession, output_root: str, name: str, schema: StructType) -> DataFrame:
    schema = StructType([*schema.fields]).add("is_row", "boolean")
    try:
        return spark.read.schema(schema).parquet(os.path.join(output_root, name)).select(schema.names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _report_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The stored schema of each report, taken from the plans themselves (no data is read)."""
    return {name: df.schema for name, df in reports_by_month(spark.createDataFrame([], BILLING_DDL), []).items()}


def read_reports(spark: SparkSession, output_root: str, months: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The stored reports, optionally limited to some months."""
    out = {}
    for name, schema in _report_schemas(spark).items():
        rows = _stored(spark, output_root, name, schema).where("is_row").drop("is_row")
        out[name] = rows if months is None else rows.where(F.col("invoice_month").isin(list(months)))
    return out


def months_run(spark: SparkSession, output_root: str) -> set[str]:
    """Months for which all seven reports are stored."""
    schema = StructType().add("invoice_month", "string")
    marks = None
    for name in REPORTS:
        rows = _stored(spark, output_root, name, schema).where("NOT is_row")
        marks = rows if marks is None else marks.unionAll(rows)
    return {row.invoice_month for row in marks.groupBy("invoice_month").count().where(F.col("count") >= len(REPORTS)).collect()}


def table_months(billing: DataFrame) -> list[str]:
    """Distinct well-formed invoice months of the billing table, at most twelve per year."""
    months = billing.select(invoice_month().alias("month")).where(is_valid_month("month")).distinct()
    return sorted(row.month for row in months.collect())


def backfill_monthly_reports(billing: DataFrame, output_root: str | None = None) -> DataFrame:
    """Row counts of all seven reports for every well-formed month of the table.

    With ``output_root`` the reports are stored there by month first, months
    already there being left as they are, and the stored rows are counted.
    """
    months = table_months(billing)
    if output_root is None:
        return row_counts(reports_by_month(billing, months), months)
    store_backfill(billing, output_root, months_per_run=12)
    return row_counts(read_reports(billing.sparkSession, output_root, months), months)


def store_backfill(billing: DataFrame, output_root: str, months_per_run: int = 3, months: Sequence[str] | None = None) -> list[str]:
    """Write every month's reports under ``output_root``, resuming after the months already done.

    Months are processed a few at a time, so a backfill that was stopped goes on
    with those not yet stored. Months that are named are always written anew.
    Returns the months written.
    """
    done = months_run(billing.sparkSession, output_root) if months is None else set()
    pending = [month for month in (sorted(months) if months is not None else table_months(billing)) if month not in done]
    for start in range(0, len(pending), months_per_run):
        run_months(billing, output_root, pending[start : start + months_per_run])
    return pending
