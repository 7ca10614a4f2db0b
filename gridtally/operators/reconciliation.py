"""Reconcile metered usage against filing totals and diagnose discrepancies.

A *cell* is a combination of month, industry and county: the grain of utility filings.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.joins import attach, enable_exchange_reuse
from gridtally.functions.values import share_of
from gridtally.layouts import ACCOUNT_USAGE
from gridtally.operators.customers import Lookups, enrich

# Join keys for each cell dimension: (usage report column, filing totals column).
DIMENSIONS = {
    "month": ("year_month", "q_yearmonth"),
    "industry": ("naics_cis", "naics"),
    "county": ("fips_county", "county_code"),
}
CELL_KEYS = ("year_month", "naics", "county_code")


def join_usage(enriched: DataFrame, usage: DataFrame) -> DataFrame:
    """Inner join enriched customer rows to monthly usage on account_id."""
    return enriched.join(usage, "account_id")


def build_usage_report(enriched: DataFrame, usage: DataFrame) -> DataFrame:
    """Build the usage report by selecting its 14 columns from the ``join_usage`` result."""
    return join_usage(enriched, usage).select(*ACCOUNT_USAGE)


def reconcile(
    report: DataFrame, totals: DataFrame, on: Sequence[str] = tuple(DIMENSIONS)
) -> DataFrame:
    """Join usage rows to filing totals on the given dimensions.

    The full filing total is repeated for every account, so sum_qfer_kwh must not be summed; use
    ``allocate_totals`` for additive amounts. Unmatched rows are dropped.
    """
    join_keys = (DIMENSIONS[dimension] for dimension in on)
    return attach(
        report, totals, reduce(and_, (F.col(a) == F.col(b) for a, b in join_keys))
    )


def _deduplicate_account_months(report: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the report to one row per account, month and combination of ``columns``."""
    return report.groupBy("account_id", "year_month", *columns).agg(
        F.max("sum_kwh").alias("sum_kwh"),
        F.max("sum_extrapolated_value").alias("sum_extrapolated_value"),
    )


def get_cell_usage(report: DataFrame) -> DataFrame:
    """Return one usage row per account and cell."""
    renamed = report.withColumnsRenamed(
        {"naics_cis": "naics", "fips_county": "county_code"}
    )
    return _deduplicate_account_months(
        renamed.dropna(subset=list(CELL_KEYS)), "naics", "county_code"
    )


def get_cell_totals(totals: DataFrame) -> DataFrame:
    """Rename the filing totals' key columns to match ``CELL_KEYS`` and drop rows with null keys."""
    return totals.withColumnRenamed("q_yearmonth", "year_month").dropna(
        subset=list(CELL_KEYS)
    )


def compute_variance(report: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare metered and filed kWh per cell, including cells present on only one side."""
    metered = (
        get_cell_usage(report)
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("accounts"),
            F.sum("sum_kwh").alias("metered_kwh"),
            F.sum("sum_extrapolated_value").alias("estimated_kwh"),
        )
    )
    filed = get_cell_totals(totals).select(
        *CELL_KEYS,
        F.col("sum_qfer_kwh").alias("filed_kwh"),
        F.lit(True).alias("is_filed"),
    )
    match_status = (
        F.when(F.col("accounts").isNull(), "filed_only")
        .when(F.col("is_filed"), "both")
        .otherwise("metered_only")
    )
    return metered.join(filed, list(CELL_KEYS), "full").select(
        *CELL_KEYS,
        match_status.alias("presence"),
        F.coalesce("accounts", F.lit(0)).alias("accounts"),
        "metered_kwh",
        "estimated_kwh",
        "filed_kwh",
        (F.col("filed_kwh") - F.col("metered_kwh")).alias("difference_kwh"),
        share_of("metered_kwh", "filed_kwh").alias("coverage"),
    )


def summarize_usage_outcomes(
    usage: DataFrame, customers: DataFrame, lookups: Lookups, totals: DataFrame
) -> DataFrame:
    """Aggregate account counts and kWh by month and reconciliation outcome.

    The outcomes are no_customer, not_enriched, not_filed and reconciled. Each account-month is
    counted once, so the outcomes sum to the month's total usage.
    """
    enriched = enrich(customers, lookups).select(
        "account_id",
        F.col("naics_cis").alias("naics"),
        F.col("fips_county").alias("county_code"),
        F.lit(True).alias("is_enriched"),
    )
    known_accounts = customers.select("account_id", F.lit(False).alias("is_enriched"))
    accounts = enriched.unionByName(known_accounts, allowMissingColumns=True).distinct()
    filed = get_cell_totals(totals).select(*CELL_KEYS, F.lit(True).alias("is_filed"))
    outcome = (
        F.when(F.max("is_enriched").isNull(), "no_customer")
        .when(~F.max("is_enriched"), "not_enriched")
        .when(F.max("is_filed").isNull(), "not_filed")
        .otherwise("reconciled")
    )
    return (
        attach(
            usage.join(accounts, "account_id", "left"), filed, list(CELL_KEYS), "left"
        )
        .groupBy("account_id", "year_month")
        .agg(outcome.alias("outcome"), F.max("sum_kwh").alias("sum_kwh"))
        .groupBy("year_month", "outcome")
        .agg(F.count("*").alias("accounts"), F.sum("sum_kwh").alias("sum_kwh"))
    )


def find_double_counted_usage(
    usage: DataFrame, customers: DataFrame, lookups: Lookups
) -> DataFrame:
    """Find account-months that are duplicated in the usage report and compute the excess kWh.

    If report_rows exceeds customer_rows, duplicate lookup keys caused join fan-out. Both counts are
    computed per account, so the duplicate report rows are never materialized.
    """
    customer_cols = ("account_id", "service_address", "naics")
    customer_counts = customers.groupBy(*customer_cols).agg(
        F.count("*").alias("copies")
    )
    duplicated_accounts = (
        enrich(customer_counts, lookups, carry=["copies"])
        .groupBy("account_id", "service_address", "naics_cis")
        .agg(F.sum("copies").alias("matches"), F.max("copies").alias("copies"))
        .groupBy("account_id")
        .agg(
            F.sum("matches").alias("report_rows"),
            F.sum("copies").alias("customer_rows"),
        )
        .filter("report_rows > 1")
    )
    excess_kwh = (F.col("sum_kwh") * (F.col("report_rows") - 1)).alias("excess_kwh")
    return usage.join(duplicated_accounts, "account_id").select(
        "account_id",
        "year_month",
        "report_rows",
        "customer_rows",
        "sum_kwh",
        excess_kwh,
    )


def allocate_totals(report: DataFrame, totals: DataFrame) -> DataFrame:
    """Allocate each filing total pro rata across the cell's accounts with positive usage."""
    usage = enable_exchange_reuse(
        get_cell_usage(report)
        .filter("sum_kwh > 0")
        .select(*CELL_KEYS, "account_id", "sum_kwh")
    )
    cell_totals = (
        usage.groupBy(*CELL_KEYS)
        .agg(F.sum("sum_kwh").alias("cell_kwh"))
        .join(
            get_cell_totals(totals).filter("sum_qfer_kwh is not null"), list(CELL_KEYS)
        )
    )
    share = F.col("sum_kwh") / F.col("cell_kwh")
    return attach(usage, cell_totals, list(CELL_KEYS)).select(
        *usage.columns,
        share.alias("usage_share"),
        (share * F.col("sum_qfer_kwh")).alias("allocated_kwh"),
    )


def build_usage_rollup(report: DataFrame) -> DataFrame:
    """Roll up usage by detail_level: grand total (0), month (1), county (2) and sector (3).

    A plain rollup would double-count an account that spans two counties in the monthly total, so
    each level is deduplicated separately. The grand total row is returned even for empty input.
    """
    dimensions = ("year_month", "county", "major_sector")
    level = F.col("detail_level")
    group_key = F.struct(
        level,
        *[
            F.when(level > depth, F.col(name)).alias(name)
            for depth, name in enumerate(dimensions)
        ],
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(len(dimensions))))
    exploded = report.withColumn("detail_level", levels).withColumn("group", group_key)
    account_months = _deduplicate_account_months(exploded, "group").select(
        "group.*", "account_id", "sum_kwh", "sum_extrapolated_value"
    )
    grand_total = report.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("detail_level")
    )
    return (
        account_months.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("detail_level", *dimensions)
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.sum("sum_kwh").alias("sum_kwh"),
            F.sum("sum_extrapolated_value").alias("estimated_kwh"),
        )
        .withColumn(
            "estimated_share", share_of(F.zeroifnull("estimated_kwh"), "sum_kwh")
        )
    )


def get_top_accounts(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` accounts by usage per county and month, with their share of its total.

    Spark applies the rank limit within each task before the shuffle, so large counties do not
    cause skew.
    """
    keys = ("county", "year_month")
    usage = _deduplicate_account_months(report.filter("sum_kwh is not null"), "county")
    usage = enable_exchange_reuse(usage.select(*keys, "account_id", "sum_kwh"))
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("sum_kwh", 6).desc(), "account_id"
    )
    ranked = usage.withColumn("usage_rank", F.row_number().over(rank_window))
    county_totals = usage.groupBy(*keys).agg(F.sum("sum_kwh").alias("county_kwh"))
    share = share_of("sum_kwh", "county_kwh").alias("county_share")
    return (
        ranked.filter(F.col("usage_rank") <= top_n)
        .join(county_totals, list(keys))
        .select(*keys, "usage_rank", "account_id", "sum_kwh", share)
    )
