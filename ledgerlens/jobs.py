"""Runnable jobs: read a folder of tables and run one query.

Every job takes a session and the folder holding the tables as
``<name>.parquet`` (``cost_lines``, ``sku_catalog``, ``export_records``,
``report_requests``) and returns a lazy DataFrame. Keyword arguments override
the query's parameters; without them a monthly job runs for
``DEFAULT_MONTH``.

Jobs that store something take the folder for it: a run into the same folder
replaces the months it covers, and a stream goes on where it stopped. Without
one, they use a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import accounts, analytics, blocks, changes, commitments, display, exports, history, insights, intervals, reports, runs, spelling
from ledgerlens.session import new_work_dir, own_session, stored
from ledgerlens.sources.billing import load_billing_from, read_table, table_path
from ledgerlens.streaming import cost_alerts, export_reports, service_totals

# Invoice month a monthly job runs for when the caller passes none.
DEFAULT_MONTH = "202506"

# Export time at which ``cost_by_service_as_of`` looks back by default: the
# close of DEFAULT_MONTH on an invoice clock eight hours behind UTC.
DEFAULT_AS_OF = "2025-07-01 08:00:00"


def _billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_billing_from(spark, tables_dir)


# The seven monthly reports.


def cost_by_service(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Net cost (after credits) of each service and currency in one invoice month."""
    return reports.cost_by_service(_billing(spark, tables_dir), month)


def compute_costs(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, min_cost: float = 100) -> DataFrame:
    """Compute Engine resources (SKU and exact label list) costing over ``min_cost`` after credits."""
    return reports.compute_costs(_billing(spark, tables_dir), month, min_cost)


def storage_top_costs(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, limit: int = 10) -> DataFrame:
    """The ``limit`` most expensive Cloud Storage resources of a month, before credits."""
    return reports.storage_top_costs(_billing(spark, tables_dir), month, limit)


def gke_cost_split(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Compute Engine net cost of a month, Kubernetes nodes and volumes against the rest."""
    return reports.gke_cost_split(_billing(spark, tables_dir), month)


def network_costs(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, min_cost: float = 100) -> DataFrame:
    """SKUs whose description contains ``Network``, in any service, costing over ``min_cost`` before credits."""
    return reports.network_costs(_billing(spark, tables_dir), month, min_cost)


def preemptible_costs(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, min_cost: float = 100) -> DataFrame:
    """Preemptible resources, in any service, costing over ``min_cost`` before credits, with usage."""
    return reports.preemptible_costs(_billing(spark, tables_dir), month, min_cost)


def non_preemptible_costs(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, min_cost: float = 100) -> DataFrame:
    """Regular CPU and memory cost of a month per credit name, before and after that credit."""
    return reports.non_preemptible_costs(_billing(spark, tables_dir), month, min_cost)


def report_display_columns(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The CPU and memory report of a month with its printed text as columns."""
    return display.report_display_columns(_billing(spark, tables_dir), month)


# Building blocks of the reports.


def billing_line_items(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One invoice month of nested billing rows as plain, named columns."""
    return blocks.billing_line_items(_billing(spark, tables_dir), month)


def service_filter(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, service: str = "Cloud Storage") -> DataFrame:
    """Billing rows of a month whose service description equals ``service`` exactly."""
    return blocks.service_filter(_billing(spark, tables_dir), month, service)


def sku_contains_filter(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, text: str = "Network") -> DataFrame:
    """Billing rows of a month whose SKU description contains ``text`` (case-sensitive)."""
    return blocks.sku_contains_filter(_billing(spark, tables_dir), month, text)


def sku_match_filter(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Billing rows of a month whose SKU contains one of ``any_of`` and none of ``none_of``."""
    return blocks.sku_match_filter(_billing(spark, tables_dir), month)


def label_key_flag(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Each billing row of a month with a three-valued flag: does a label key equal one of ``keys``."""
    return blocks.label_key_flag(_billing(spark, tables_dir), month)


def exploded_credits(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One row per credit of each billing row of a month; rows without credits appear once."""
    return blocks.exploded_credits(_billing(spark, tables_dir), month)


def row_credit_total(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Each billing row of a month with the exact, unrounded sum of its own credits."""
    return blocks.row_credit_total(_billing(spark, tables_dir), month)


def gross_and_net_cost(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Gross, credit and net cost of each service, SKU and currency in a month."""
    return blocks.gross_and_net_cost(_billing(spark, tables_dir), month)


def usage_by_unit(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Usage of each SKU in a month per pricing unit; units are never mixed."""
    return blocks.usage_by_unit(_billing(spark, tables_dir), month)


def credits_by_name(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Total credit of a month per credit name and currency; rows without credits fall under ''."""
    return blocks.credits_by_name(_billing(spark, tables_dir), month)


def cost_by_labels(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Gross cost of a month per exact label list (order matters) and currency."""
    return blocks.cost_by_labels(_billing(spark, tables_dir), month)


def nonzero_costs(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """SKU totals of a month whose gross cost, rounded to cents, is not zero."""
    return blocks.nonzero_costs(_billing(spark, tables_dir), month)


def costs_above_threshold(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, min_cost: float = 100) -> DataFrame:
    """SKU totals of a month whose gross cost, rounded to cents, exceeds ``min_cost``."""
    return blocks.costs_above_threshold(_billing(spark, tables_dir), month, min_cost)


def top_costs(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    """The ``k`` most expensive resources (SKU, currency, label list) of a month by gross cost, ranked."""
    return blocks.top_costs(_billing(spark, tables_dir), month, k)


# Analyses across months and dimensions.


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sku_catalog")


def gke_cost_split_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kubernetes against other Compute Engine net cost for every well-formed invoice month."""
    return analytics.gke_cost_split_by_month(_billing(spark, tables_dir))


def credit_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits granted per invoice month, credit name (NULL its own group) and currency."""
    return analytics.credit_totals_by_month(_billing(spark, tables_dir))


def cost_by_billing_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross, credit and net cost per invoice month, billing account and currency."""
    return analytics.cost_by_billing_account(_billing(spark, tables_dir))


def cost_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net cost per invoice month, project (NULL for account-level charges) and currency."""
    return analytics.cost_by_project(_billing(spark, tables_dir))


def cost_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net cost per invoice month, region (NULL for global SKUs) and currency."""
    return analytics.cost_by_region(_billing(spark, tables_dir))


def negative_cost_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds and adjustments: rows with negative cost per month, service, SKU and currency."""
    return analytics.negative_cost_lines(_billing(spark, tables_dir))


def invoice_vs_usage_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross cost by invoice month against the UTC calendar month in which usage started."""
    return analytics.invoice_vs_usage_month(_billing(spark, tables_dir))


def daily_cost_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross cost per UTC usage date, service and currency over the whole table."""
    return analytics.daily_cost_by_service(_billing(spark, tables_dir))


def late_cost_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost exported on or after the first day of the month after its invoice month, per month and currency."""
    return analytics.late_cost_by_month(_billing(spark, tables_dir))


def effective_unit_price_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net cost per pricing unit of each SKU, month, currency and unit."""
    return analytics.effective_unit_price_by_sku(_billing(spark, tables_dir))


def preemptible_share_of_compute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of Compute Engine gross cost that is preemptible, per month and currency."""
    return analytics.preemptible_share_of_compute(_billing(spark, tables_dir))


def unlabeled_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross cost without any labels, and its share, per month, service and currency."""
    return analytics.unlabeled_cost_share(_billing(spark, tables_dir))


def credit_coverage_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each service's monthly gross cost that its credits cover."""
    return analytics.credit_coverage_by_service(_billing(spark, tables_dir))


def export_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and cost per invoice month, currency and band of export delay after usage ended."""
    return analytics.export_delay_profile(_billing(spark, tables_dir))


def approx_distinct_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct resources (SKU, exact label list, currency) per month and service."""
    return analytics.approx_distinct_resources(_billing(spark, tables_dir))


def approx_line_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line cost per SKU and currency."""
    return analytics.approx_line_cost_quantiles(_billing(spark, tables_dir))


def approx_top_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label lists carried by at least ``min_share`` of a month's rows, with their row counts."""
    return analytics.approx_top_label_sets(_billing(spark, tables_dir))


def month_over_month_service_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's net cost per month beside the previous calendar month, with the change."""
    return analytics.month_over_month_service_change(_billing(spark, tables_dir))


def label_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact label key in use, with row and value counts and its spelling variants."""
    return analytics.label_key_inventory(_billing(spark, tables_dir))


def project_top_skus(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 3) -> DataFrame:
    """The ``k`` SKUs with the highest net cost in each project for a month."""
    return analytics.project_top_skus(_billing(spark, tables_dir), month, k)


def top_resources_per_service(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 5) -> DataFrame:
    """The ``k`` resources with the highest gross cost in each service for a month."""
    return analytics.top_resources_per_service(_billing(spark, tables_dir), month, k)


def month_to_date_cost(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Running month-to-date gross cost per service and currency, day by day (UTC usage dates)."""
    return analytics.month_to_date_cost(_billing(spark, tables_dir), month)


def cost_by_label_key_value(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Gross cost of a month per single label (key, value) and currency; a row counts under each of its pairs."""
    return analytics.cost_by_label_key_value(_billing(spark, tables_dir), month)


def true_net_non_preemptible(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Regular CPU and memory cost of a month counted once per row: gross, credits and net."""
    return analytics.true_net_non_preemptible(_billing(spark, tables_dir), month)


def cost_by_service_as_of(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Net cost per service of a month as known at export time ``as_of``, beside today's figure."""
    return analytics.cost_by_service_as_of(_billing(spark, tables_dir), month, as_of)


def list_price_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed USD cost of each catalogued SKU per month against amount times list price."""
    return analytics.list_price_deviation(_billing(spark, tables_dir), _catalog(spark, tables_dir))


def sku_catalog_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (SKU id, description) billed, against the catalog: unknown ids and differing descriptions."""
    return analytics.sku_catalog_conformance(_billing(spark, tables_dir), _catalog(spark, tables_dir))


# Raw export files.


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(own_session(spark), tables_dir, "export_records")


def quarantine_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-delivery lines that cannot become billing rows, each with the first reason it fails."""
    return exports.quarantine_export_records(_records(spark, tables_dir))


def ingest_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-delivery lines that pass every check, parsed into the billing layout."""
    return exports.ingest_export_records(_records(spark, tables_dir))


def merge_export_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deliveries applied at once to an empty line table."""
    return exports.merge_export_redeliveries(_records(spark, tables_dir))


def export_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: deliveries, lines and invalid lines of the latest delivery, and lines changed since the first."""
    return exports.export_file_summary(_records(spark, tables_dir))


# Streaming jobs: each run processes what is available and returns the resulting table.


def incremental_service_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the billing table through the running service totals and return the totals it ends with."""
    source = table_path(tables_dir, "cost_lines")
    return service_totals.run_service_totals(spark, source, work_dir or new_work_dir(spark, "service-totals"))


def streaming_cost_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the billing table through the cost alerts and return every alert raised."""
    source = table_path(tables_dir, "cost_lines")
    return cost_alerts.run_cost_alerts(spark, source, work_dir or new_work_dir(spark, "cost-alerts"))


def reports_from_export_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream export lines into the billing table and return the printed reports of every month in it."""
    source = table_path(tables_dir, "export_records")
    return export_reports.run_export_reports(spark, source, work_dir or new_work_dir(spark, "export-reports"))


# Monthly runs.


def run_report_requests(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Check every request, run and store the seven reports once per runnable month, and count their rows."""
    requests = read_table(spark, tables_dir, "report_requests")
    return runs.run_report_requests(requests, _billing(spark, tables_dir), output_root=output_root or new_work_dir(spark, "requested-reports"))


def backfill_monthly_reports(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Store all seven reports for every well-formed month of the table and count their rows."""
    return runs.backfill_monthly_reports(_billing(spark, tables_dir), output_root or new_work_dir(spark, "monthly-reports"))


def monthly_reports(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, output_root: str | None = None) -> DataFrame:
    """Run and store the seven reports of one month and return every row with its printed text."""
    return accounts.stored_monthly_reports(_billing(spark, tables_dir), month, output_root or new_work_dir(spark, "monthly-reports"))


# Cleaning and allocating the bill.


def remove_reexported_rows(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the billing table without repeated rows to the new folder ``output``, and show per month what the repeats had added."""
    return accounts.remove_reexported_rows(_billing(spark, tables_dir), output or new_work_dir(spark, "clean-cost-lines"))


def project_chargeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's own net cost and its share of the account-level charges, per month."""
    return accounts.project_chargeback(_billing(spark, tables_dir))


def preemptible_savings(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """What each regular resource of a month would save on the preemptible SKU of its kind."""
    return accounts.preemptible_savings(_billing(spark, tables_dir), _catalog(spark, tables_dir), month)


def credit_expiry_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each credit's monthly use falls in the month's last seven days."""
    return accounts.credit_expiry_exposure(_billing(spark, tables_dir))


# Forecasts, anomalies and clusters.


def monthly_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's net cost per service and currency from a least-squares trend over past months."""
    return insights.monthly_cost_forecast(_billing(spark, tables_dir))


def daily_cost_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day of each service and project with its learned normal range and an anomaly flag."""
    return insights.daily_cost_anomalies(_billing(spark, tables_dir))


def resource_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group resources into ``k`` clusters by the shape of their daily cost and usage."""
    return insights.resource_usage_clusters(_billing(spark, tables_dir))


def cost_by_sku_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net cost per invoice month, catalog category and currency."""
    return analytics.cost_by_sku_category(_billing(spark, tables_dir), _catalog(spark, tables_dir))


def project_credit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each project's monthly gross cost that credits cover (NULL project: account-level charges)."""
    return analytics.project_credit_coverage(_billing(spark, tables_dir))


def sku_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU's effective net price per pricing unit by month, against the calendar month before."""
    return analytics.sku_price_changes(_billing(spark, tables_dir))


# Waste: time billed twice, idle resources, uncommitted spend.


def double_billed_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources billed more than once for the same time, and the cost at stake."""
    return intervals.double_billed_usage(_billing(spark, tables_dir))


def resource_run_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each resource ran, what each period cost, and how long it stood idle before."""
    return intervals.resource_run_periods(_billing(spark, tables_dir))


def commitment_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly CPU and memory spend each account should commit to, and what that saves."""
    return commitments.commitment_sizing(_billing(spark, tables_dir))


# Explaining the bill and tidying its labels.


def explain_cost_change(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The most specific combinations of service, project, region and label behind a month's change in cost."""
    return changes.explain_cost_change(_billing(spark, tables_dir), month)


def cost_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net cost of every month by service, project and region, with all subtotals."""
    return changes.cost_cube(_billing(spark, tables_dir))


def misspelt_label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label values that are probably one value spelt differently, each with the spelling to use instead."""
    return spelling.misspelt_label_values(_billing(spark, tables_dir))


# Looking back over many months.


def distinct_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many distinct resources each service had in the 1, 3 and 12 months up to each month, from stored sketches."""
    return history.distinct_resources(stored(history.resource_sketches(_billing(spark, tables_dir)), "resource-sketches"))


def price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU's history of unit prices as periods in which the price stayed the same."""
    return history.price_periods(_billing(spark, tables_dir))
