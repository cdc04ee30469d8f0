"""Cost analyses across months, projects, regions, days, labels and the SKU catalog.

These widen the monthly reports: the same exact-decimal money rules (sum in
decimal, round half away from zero to cents, thresholds on the rounded
value), applied over every month at once or along other dimensions. All are
single aggregations with map-side partial aggregation, so a hot key (a
project holding a large share of the rows) is combined inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.billing import (
    cpu_and_memory,
    credit_sum,
    credit_total,
    gross_cost,
    invoice_month,
    is_gke,
    is_valid_month,
    label_set,
    labels_json,
    month_slice,
    net_cost,
    resolve_month,
    service_is,
    sku_contains,
    usage_amount,
)
from ledgerlens.functions.clock import utc_date, utc_instant, utc_midnight, utc_month_text
from ledgerlens.functions.money import USAGE, as_money, cents, money_sum, money_sum_or_zero, ratio, to_double, usage_sum, zero
from ledgerlens.operators.joins import null_safe_join
from ledgerlens.operators.labels import label_pairs
from ledgerlens.operators.ranking import cost_order, top_k_per_group

COMPUTE = "Compute Engine"
PREEMPTIBLE_TEXT = "Preemptible"


def _rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


def _d(name: str) -> Column:
    return to_double(F.col(name)).alias(name)


def _month_col() -> Column:
    return invoice_month().alias("invoice_month")


def _next_month(month: Column) -> Column:
    """The ``YYYYMM`` text of the calendar month after ``month``."""
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("01")), "yyyyMMdd"), 1), "yyyyMM")


# Totals by month and one other dimension.


def gke_cost_split_by_month(billing: DataFrame) -> DataFrame:
    """Kubernetes against other Compute Engine net cost for every well-formed invoice month."""
    rows = billing.where(service_is(COMPUTE) & is_valid_month(invoice_month()))
    agg = rows.groupBy(_month_col(), is_gke().alias("is_gke"), "currency").agg(net_cost().alias("total_cost"))
    return agg.select("invoice_month", "is_gke", "currency", _d("total_cost"))


def credit_totals_by_month(billing: DataFrame) -> DataFrame:
    """Credits granted per invoice month, credit name (NULL its own group) and currency."""
    entries = billing.select(_month_col(), "currency", F.explode("credits").alias("credit"))
    agg = entries.groupBy("invoice_month", F.col("credit.name").alias("credit_name"), "currency").agg(
        F.count(F.lit(1)).alias("entries"),
        cents(money_sum_or_zero("credit.amount")).alias("credit_amount"),
    )
    return agg.select("invoice_month", "credit_name", "currency", "entries", _d("credit_amount"))


def _gross_credit_net(billing: DataFrame, keys: list[Column], with_credit: bool = True) -> DataFrame:
    measures = [_rows(), gross_cost().alias("gross_cost")]
    if with_credit:
        measures.append(cents(credit_sum()).alias("credit_total"))
    measures.append(net_cost().alias("net_cost"))
    return billing.groupBy(*keys).agg(*measures)


def cost_by_billing_account(billing: DataFrame) -> DataFrame:
    """Gross, credit and net cost per invoice month, billing account and currency."""
    agg = _gross_credit_net(billing, [_month_col(), F.col("billing_account_id"), F.col("currency")])
    return agg.select(
        "invoice_month", "billing_account_id", "currency", "rows", _d("gross_cost"), _d("credit_total"), _d("net_cost")
    )


def cost_by_project(billing: DataFrame) -> DataFrame:
    """Gross and net cost per invoice month, project (NULL for account-level charges) and currency."""
    agg = _gross_credit_net(billing, [_month_col(), F.col("project.id").alias("project_id"), F.col("currency")], with_credit=False)
    return agg.select("invoice_month", "project_id", "currency", "rows", _d("gross_cost"), _d("net_cost"))


def cost_by_region(billing: DataFrame) -> DataFrame:
    """Gross and net cost per invoice month, region (NULL for global SKUs) and currency."""
    agg = _gross_credit_net(billing, [_month_col(), F.col("location.region").alias("region"), F.col("currency")], with_credit=False)
    return agg.select("invoice_month", "region", "currency", "rows", _d("gross_cost"), _d("net_cost"))


def negative_cost_lines(billing: DataFrame) -> DataFrame:
    """Refunds and adjustments: rows with negative cost per month, service, SKU and currency."""
    agg = (
        billing.where(F.col("cost") < 0)
        .groupBy(_month_col(), F.col("service.description").alias("service"), F.col("sku.description").alias("sku"), "currency")
        .agg(
            _rows(),
            gross_cost().alias("total_cost"),
            F.min("export_time").alias("first_export"),
            F.max("export_time").alias("last_export"),
        )
    )
    return agg.select("invoice_month", "service", "sku", "currency", "rows", _d("total_cost"), "first_export", "last_export")


def invoice_vs_usage_month(billing: DataFrame) -> DataFrame:
    """Gross cost by invoice month against the UTC calendar month in which usage started."""
    agg = billing.groupBy(
        _month_col(), utc_month_text("usage_start_time").alias("usage_month"), "currency"
    ).agg(_rows(), gross_cost().alias("total_cost"))
    return agg.select("invoice_month", "usage_month", "currency", "rows", _d("total_cost"))


def daily_cost_by_service(billing: DataFrame) -> DataFrame:
    """Gross cost per UTC usage date, service and currency over the whole table."""
    agg = billing.groupBy(
        utc_date("usage_start_time").alias("usage_date"), F.col("service.description").alias("service"), "currency"
    ).agg(_rows(), gross_cost().alias("total_cost"))
    return agg.select("usage_date", "service", "currency", "rows", _d("total_cost"))


def late_cost_by_month(billing: DataFrame) -> DataFrame:
    """Cost exported on or after the first day of the month after its invoice month, per month and currency."""
    rows = billing.where(is_valid_month(invoice_month()))
    next_month = F.add_months(F.to_date(F.concat(invoice_month(), F.lit("01")), "yyyyMMdd"), 1)
    late = F.col("export_time") >= utc_midnight(next_month)
    agg = rows.groupBy(_month_col(), "currency").agg(
        _rows(),
        gross_cost().alias("total_cost"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        cents(F.coalesce(F.sum(F.when(late, as_money("cost"))), zero())).alias("late_cost"),
    )
    return agg.select("invoice_month", "currency", "rows", _d("total_cost"), "late_rows", _d("late_cost"))


def effective_unit_price_by_sku(billing: DataFrame) -> DataFrame:
    """Gross and net cost per pricing unit of each SKU, month, currency and unit."""
    agg = billing.groupBy(
        _month_col(), F.col("sku.id").alias("sku_id"), "currency", F.col("usage.pricing_unit").alias("unit")
    ).agg(
        usage_sum().alias("amount"),
        money_sum("cost").alias("gross"),
        credit_sum().alias("credits"),
    )
    usable = (F.col("amount") != 0) & F.col("gross").isNotNull()
    return agg.select(
        "invoice_month",
        "sku_id",
        "currency",
        "unit",
        to_double(cents(F.col("amount"))).alias("amount"),
        F.when(usable, ratio(F.col("gross"), F.col("amount"))).alias("gross_unit_price"),
        F.when(usable, ratio(F.col("gross") + F.col("credits"), F.col("amount"))).alias("net_unit_price"),
    )


def preemptible_share_of_compute(billing: DataFrame) -> DataFrame:
    """Share of Compute Engine gross cost that is preemptible, per month and currency."""
    rows = billing.where(service_is(COMPUTE))
    pre = sku_contains(PREEMPTIBLE_TEXT)
    agg = rows.groupBy(_month_col(), "currency").agg(
        money_sum_or_zero("cost").alias("compute"),
        F.coalesce(F.sum(F.when(pre, as_money("cost"))), zero()).alias("preemptible"),
    )
    return agg.select(
        "invoice_month",
        "currency",
        to_double(cents(F.col("compute"))).alias("compute_cost"),
        to_double(cents(F.col("preemptible"))).alias("preemptible_cost"),
        ratio(F.col("preemptible"), F.col("compute")).alias("share"),
    )


def unlabeled_cost_share(billing: DataFrame) -> DataFrame:
    """Gross cost without any labels, and its share, per month, service and currency."""
    unlabeled = F.coalesce(F.array_size("labels"), F.lit(0)) == 0
    agg = billing.groupBy(_month_col(), F.col("service.description").alias("service"), "currency").agg(
        money_sum("cost").alias("total"),
        F.coalesce(F.sum(F.when(unlabeled, as_money("cost"))), zero()).alias("unlabeled"),
    )
    return agg.select(
        "invoice_month",
        "service",
        "currency",
        to_double(cents(F.col("total"))).alias("total_cost"),
        to_double(cents(F.col("unlabeled"))).alias("unlabeled_cost"),
        ratio(F.col("unlabeled"), F.col("total")).alias("unlabeled_share"),
    )


def credit_coverage_by_service(billing: DataFrame) -> DataFrame:
    """Share of each service's monthly gross cost that its credits cover."""
    agg = billing.groupBy(_month_col(), F.col("service.description").alias("service"), "currency").agg(
        money_sum("cost").alias("gross"), credit_sum().alias("credits")
    )
    return agg.select(
        "invoice_month",
        "service",
        "currency",
        to_double(cents(F.col("gross"))).alias("gross_cost"),
        to_double(cents(F.col("credits"))).alias("credit_total"),
        F.when(F.col("gross") > 0, ratio(-F.col("credits"), F.col("gross"))).alias("coverage"),
    )


# Delay bands of export time behind the end of usage, with their lower bounds in hours.
DELAY_BANDS = (("under_6h", None), ("6h_to_1d", 6), ("1d_to_3d", 24), ("3d_to_30d", 72), ("30d_or_more", 720))


def _delay_band(delay_seconds: Column) -> Column:
    band = F.lit(DELAY_BANDS[0][0])
    for name, hours in DELAY_BANDS[1:]:
        band = F.when(delay_seconds >= F.lit(hours * 3600), F.lit(name)).otherwise(band)
    return band


def export_delay_profile(billing: DataFrame) -> DataFrame:
    """Rows and cost per invoice month, currency and band of export delay after usage ended."""
    delay = (F.unix_micros("export_time") - F.unix_micros("usage_end_time")) / F.lit(1_000_000)
    agg = billing.groupBy(_month_col(), "currency", _delay_band(delay).alias("band")).agg(
        _rows(), cents(money_sum_or_zero("cost")).alias("total_cost")
    )
    return agg.select("invoice_month", "currency", "band", "rows", _d("total_cost"))


# Approximate aggregates.


def approx_distinct_resources(billing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct resources (SKU, exact label list, currency) per month and service.

    HyperLogLog++ with relative standard deviation ``rsd``: one fixed-size
    sketch per group, merged across tasks, so memory does not grow with the
    number of resources.
    """
    resource = F.struct(F.col("sku.description"), label_set(), F.col("currency"))
    agg = billing.groupBy(_month_col(), F.col("service.description").alias("service")).agg(
        _rows(), F.approx_count_distinct(resource, rsd).alias("resources")
    )
    return agg.select("invoice_month", "service", "rows", "resources")


def approx_line_cost_quantiles(billing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line cost per SKU and currency.

    Quantile sketches with rank error at most n / ``accuracy``, merged across
    tasks; a hot SKU never has its rows gathered in one place.
    """
    agg = (
        billing.where(F.col("cost").isNotNull())
        .groupBy(F.col("sku.description").alias("sku"), "currency")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy).alias("q"))
    )
    return agg.select("sku", "currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_label_sets(billing: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Label lists carried by at least ``min_share`` of a month's rows, with their row counts.

    Counts are exact (partial counts per task, then one shuffle of the
    distinct label lists), which is within any tolerance an estimate would
    be allowed.
    """
    counts = billing.groupBy(_month_col(), label_set().alias("label_set")).agg(F.count(F.lit(1)).alias("approx_rows"))
    # Month totals come from the counts themselves, so the table is read once.
    totals = counts.groupBy("invoice_month").agg(F.sum("approx_rows").alias("_n"))
    joined = null_safe_join(counts, totals, ["invoice_month"])
    kept = joined.where(F.col("approx_rows") >= F.col("_n") * F.lit(min_share))
    return kept.select("invoice_month", labels_json("label_set").alias("labels"), "approx_rows")


# One month, ranked or running.


def project_top_skus(billing: DataFrame, month: str | None = None, k: int = 3) -> DataFrame:
    """The ``k`` SKUs with the highest net cost in each project for a month."""
    agg = (
        month_slice(billing, month)
        .groupBy(F.col("project.id").alias("project_id"), F.col("sku.description").alias("sku"), "currency")
        .agg(net_cost().alias("net_cost"))
        .where(F.col("net_cost").isNotNull())
    )
    flat = agg.select("project_id", "sku", "currency", _d("net_cost"))
    ranked = top_k_per_group(flat, ["project_id"], cost_order("net_cost", ("sku", "currency")), k, spread_cols=["sku", "currency"])
    return ranked.select("project_id", "rank", "sku", "currency", "net_cost")


def top_resources_per_service(billing: DataFrame, month: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` resources with the highest gross cost in each service for a month."""
    agg = (
        month_slice(billing, month)
        .groupBy(
            F.col("service.description").alias("service"),
            F.col("sku.description").alias("sku"),
            label_set().alias("label_set"),
            "currency",
        )
        .agg(gross_cost().alias("total_cost"))
        .where(F.col("total_cost") != 0)
    )
    flat = agg.select("service", "sku", labels_json("label_set").alias("labels"), "currency", _d("total_cost"))
    order = cost_order("total_cost", ("sku", "labels", "currency"))
    ranked = top_k_per_group(flat, ["service"], order, k, spread_cols=["sku", "labels", "currency"])
    return ranked.select("service", "rank", "sku", "labels", "currency", "total_cost")


def month_to_date_cost(billing: DataFrame, month: str | None = None) -> DataFrame:
    """Running month-to-date gross cost per service and currency, day by day (UTC usage dates)."""
    daily = (
        month_slice(billing, month)
        .groupBy(F.col("service.description").alias("service"), "currency", utc_date("usage_start_time").alias("usage_date"))
        .agg(money_sum_or_zero("cost").alias("day"))
    )
    # A series holds one row per day of the month, so each window partition stays small.
    upto = Window.partitionBy("service", "currency").orderBy("usage_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "service",
        "currency",
        "usage_date",
        to_double(cents(F.col("day"))).alias("day_cost"),
        to_double(cents(F.sum("day").over(upto))).alias("mtd_cost"),
    )


def cost_by_label_key_value(billing: DataFrame, month: str | None = None) -> DataFrame:
    """Gross cost of a month per single label (key, value) and currency; a row counts under each of its pairs."""
    pairs = label_pairs(month_slice(billing, month), keep=["currency", "cost"])
    agg = pairs.groupBy("key", "value", "currency").agg(_rows(), gross_cost().alias("total_cost"))
    return agg.select("key", "value", "currency", "rows", _d("total_cost"))


def true_net_non_preemptible(billing: DataFrame, month: str | None = None) -> DataFrame:
    """Regular CPU and memory cost of a month counted once per row: gross, credits and net."""
    agg = (
        month_slice(billing, month).where(cpu_and_memory())
        .groupBy(
            label_set().alias("label_set"),
            F.col("sku.description").alias("sku"),
            "currency",
            F.col("usage.pricing_unit").alias("unit"),
        )
        .agg(
            gross_cost().alias("gross_cost"),
            cents(credit_sum()).alias("credit_total"),
            net_cost().alias("net_cost"),
            usage_amount().alias("amount"),
        )
    )
    return agg.select(
        labels_json("label_set").alias("labels"), "sku", "currency", "unit", _d("gross_cost"), _d("credit_total"), _d("net_cost"), _d("amount")
    )


def _net_or_zero() -> Column:
    return cents(money_sum_or_zero("cost") + credit_sum())


def cost_by_service_as_of(billing: DataFrame, month: str | None = None, as_of: str | None = None) -> DataFrame:
    """Net cost per service of a month as known at export time ``as_of``, beside today's figure.

    ``as_of`` defaults to the moment the month closes on the invoice clock
    (the first of the next month, 08:00 UTC).
    """
    m = resolve_month(month)
    if as_of is not None:
        cutoff = utc_instant(as_of)
    else:
        close = F.add_months(F.to_date(F.lit(m + "01"), "yyyyMMdd"), 1)
        cutoff = utc_midnight(close) + F.expr("INTERVAL 8 HOURS")
    known = F.col("export_time") <= cutoff
    agg = month_slice(billing, m).groupBy(F.col("service.description").alias("description"), "currency").agg(
        cents(
            F.coalesce(F.sum(F.when(known, as_money("cost"))), zero())
            + F.coalesce(F.sum(F.when(known, credit_total())), zero())
        ).alias("as_of"),
        _net_or_zero().alias("now"),
    )
    return agg.select(
        "description",
        "currency",
        to_double(F.col("as_of")).alias("total_as_of"),
        to_double(F.col("now")).alias("total_now"),
        to_double(F.col("now") - F.col("as_of")).alias("restated"),
    )


def month_over_month_service_change(billing: DataFrame) -> DataFrame:
    """Each service's net cost per month beside the previous calendar month, with the change.

    A month appears if the table has rows in it; a (service, currency) appears
    in it if it has rows in that month or the one before, the missing side
    counting as 0.
    """
    monthly = (
        billing.where(is_valid_month(invoice_month()))
        .groupBy(_month_col(), F.col("service.description").alias("service"), "currency")
        .agg(_net_or_zero().alias("net"))
    )
    # Each total counts in its own month and, as the previous one, in the next.
    missing = F.lit(None).cast(monthly.schema["net"].dataType)
    own = F.struct("invoice_month", "net", missing.alias("prev"), F.lit(True).alias("billed"))
    later = F.struct(_next_month(F.col("invoice_month")).alias("invoice_month"), missing.alias("net"), F.col("net").alias("prev"), F.lit(False).alias("billed"))
    both = (
        monthly.select("service", "currency", F.inline(F.array(own, later)))
        .groupBy("invoice_month", "service", "currency")
        .agg(F.coalesce(F.max("net"), zero()).alias("net"), F.coalesce(F.max("prev"), zero()).alias("prev"), F.max("billed").alias("billed"))
    )
    # One row per service and currency of a month: small.
    present = F.max("billed").over(Window.partitionBy("invoice_month"))
    kept = both.withColumn("present", present).where("present")
    return kept.select(
        "invoice_month",
        "service",
        "currency",
        to_double(F.col("net")).alias("net_cost"),
        to_double(F.col("prev")).alias("previous_net_cost"),
        to_double(F.col("net") - F.col("prev")).alias("change"),
    )


def label_key_inventory(billing: DataFrame) -> DataFrame:
    """Every exact label key in use, with row and value counts and its spelling variants.

    ``normalized`` lower-cases the key and strips surrounding white space;
    ``variants`` counts the exact keys that share that form, so ``Team``,
    ``team `` and ``team`` show up as three variants of ``team``.
    """
    lists = billing.where(F.size("labels") > 0).groupBy("labels").agg(F.count(F.lit(1)).alias("n"))
    # Each list gives its row count once per key, and each of its pairs without one.
    counts = F.transform(
        F.array_distinct("labels.key"),
        lambda key: F.struct(key.alias("key"), F.lit(None).cast("string").alias("value"), F.col("n").alias("rows")),
    )
    pairs = F.transform(
        F.array_distinct("labels"),
        lambda label: F.struct(label["key"].alias("key"), label["value"].alias("value"), F.lit(0).cast("bigint").alias("rows")),
    )
    by_value = lists.select(F.inline(F.concat(counts, pairs))).groupBy("key", "value").agg(F.sum("rows").alias("rows"))
    keys = by_value.groupBy("key").agg(F.sum("rows").alias("rows"), F.count("value").alias("values"))
    normalized = F.lower(F.regexp_replace(F.col("key"), r"(?U)^\s+|\s+$", ""))
    keys = keys.withColumn("normalized", normalized)
    # One row per distinct key: small, so a window over the normalized form is cheap.
    variants = F.when(F.col("key").isNull(), F.lit(1)).otherwise(F.count(F.lit(1)).over(Window.partitionBy("normalized")))
    return keys.select("key", "rows", "values", "normalized", variants.cast("bigint").alias("variants"))


# Against the SKU catalog.

_PRICE = DecimalType(24, 12)


def _catalog(sku_catalog: DataFrame, cols: list[str]) -> DataFrame:
    return sku_catalog.select(*cols).dropDuplicates(["sku_id"])


def list_price_deviation(billing: DataFrame, sku_catalog: DataFrame) -> DataFrame:
    """Billed USD cost of each catalogued SKU per month against amount times list price."""
    usd = billing.where(F.col("currency") == "USD").select(_month_col(), F.col("sku.id").alias("sku_id"), "cost", "usage")
    catalog = _catalog(sku_catalog, ["sku_id", "list_price_usd"])
    agg = usd.groupBy("invoice_month", "sku_id").agg(
        F.coalesce(usage_sum(), F.lit(0).cast(USAGE)).alias("amount"), money_sum_or_zero("cost").alias("billed")
    )
    priced = agg.join(catalog, "sku_id")
    list_cost = F.col("amount") * F.col("list_price_usd").cast(_PRICE)
    priced = priced.withColumn("list_cost", list_cost)
    return priced.select(
        "invoice_month",
        "sku_id",
        to_double(cents(F.col("amount"))).alias("amount"),
        to_double(cents(F.col("billed"))).alias("billed_cost"),
        to_double(cents(F.col("list_cost"))).alias("list_cost"),
        # Spark rounds the exact product to six decimals, too few for the ratio of small costs.
        ratio(F.col("billed"), to_double(F.col("amount")) * F.col("list_price_usd")).alias("ratio"),
    )


def sku_catalog_conformance(billing: DataFrame, sku_catalog: DataFrame) -> DataFrame:
    """Each (SKU id, description) billed, against the catalog: unknown ids and differing descriptions."""
    pairs = billing.groupBy(F.col("sku.id").alias("sku_id"), F.col("sku.description").alias("description")).agg(
        _rows(), F.min("usage_start_time").alias("first_usage"), F.max("usage_start_time").alias("last_usage")
    )
    catalog = _catalog(sku_catalog, ["sku_id", "sku_description"]).withColumn("_known", F.lit(True))
    joined = pairs.join(catalog, "sku_id", "left")
    return joined.select(
        "sku_id",
        "description",
        "rows",
        "first_usage",
        "last_usage",
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_catalog"),
        F.col("sku_description").alias("catalog_description"),
        F.coalesce(F.col("description") == F.col("sku_description"), F.lit(False)).alias("matches"),
    )


def cost_by_sku_category(billing: DataFrame, sku_catalog: DataFrame) -> DataFrame:
    """Gross and net cost per invoice month, catalog category and currency.

    The category comes from the SKU catalog by SKU id; rows whose SKU is not
    in the catalog, or whose catalog entry has no category, form the NULL
    category, so the categories of a month add up to its whole bill.
    """
    catalog = _catalog(sku_catalog, ["sku_id", "category"])
    by_sku = billing.groupBy(_month_col(), F.col("sku.id").alias("sku_id"), "currency").agg(
        _rows(), money_sum("cost").alias("cost"), credit_sum().alias("credits")
    )
    cost, credits = F.sum("cost"), F.sum("credits")
    agg = by_sku.join(catalog, "sku_id", "left").groupBy("invoice_month", "category", "currency").agg(
        F.sum("rows").alias("rows"), cents(cost).alias("gross_cost"), cents(cost + credits).alias("net_cost")
    )
    return agg.select("invoice_month", "category", "currency", "rows", _d("gross_cost"), _d("net_cost"))


def project_credit_coverage(billing: DataFrame) -> DataFrame:
    """Share of each project's monthly gross cost that credits cover (NULL project: account-level charges)."""
    agg = billing.groupBy(_month_col(), F.col("project.id").alias("project_id"), "currency").agg(
        money_sum("cost").alias("gross"), credit_sum().alias("credits")
    )
    return agg.select(
        "invoice_month",
        "project_id",
        "currency",
        to_double(cents(F.col("gross"))).alias("gross_cost"),
        to_double(cents(F.col("credits"))).alias("credit_total"),
        F.when(F.col("gross") > 0, ratio(-F.col("credits"), F.col("gross"))).alias("coverage"),
    )


def sku_price_changes(billing: DataFrame, min_change: float = 0.1) -> DataFrame:
    """Each SKU's effective net price per pricing unit by month, against the calendar month before.

    The price is (cost + credits) / usage over the month's rows of a SKU id,
    currency and unit (NULL without usage or cost). ``change`` is the
    relative move from the previous calendar month, and ``large_change``
    flags moves of at least ``min_change`` either way. Prices are joined to
    the previous month's by key, so no window spans a SKU's whole history.
    """
    monthly = (
        billing.where(is_valid_month(invoice_month()))
        .groupBy(_month_col(), F.col("sku.id").alias("sku_id"), "currency", F.col("usage.pricing_unit").alias("unit"))
        .agg(
            usage_sum().alias("amount"),
            money_sum("cost").alias("gross"),
            credit_sum().alias("credits"),
        )
    )
    priced = monthly.select(
        "invoice_month",
        "sku_id",
        "currency",
        "unit",
        F.when((F.col("amount") != 0) & F.col("gross").isNotNull(), ratio(F.col("gross") + F.col("credits"), F.col("amount"))).alias(
            "unit_price"
        ),
    )
    previous = priced.select(
        _next_month(F.col("invoice_month")).alias("invoice_month"),
        "sku_id",
        "currency",
        "unit",
        F.col("unit_price").alias("previous_unit_price"),
    )
    both = null_safe_join(priced, previous, ["invoice_month", "sku_id", "currency", "unit"], how="left")
    change = F.when(F.col("previous_unit_price") != 0, (F.col("unit_price") - F.col("previous_unit_price")) / F.abs(F.col("previous_unit_price")))
    return both.select(
        "invoice_month",
        "sku_id",
        "currency",
        "unit",
        "unit_price",
        "previous_unit_price",
        change.alias("change"),
        F.coalesce(F.abs(change) >= F.lit(min_change), F.lit(False)).alias("large_change"),
    )
