"""Reconciliation of account usage against filings, with reports that explain the variances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.scratch import create_scratch_folder
from gridtally.layouts import ACCOUNT_USAGE, PUBLIC_USAGE, WITHHELD_USAGE
from gridtally.operators import reconciliation
from gridtally.operators.disclosure import SUPPRESSED_LEVEL, assign_disclosure_groups
from gridtally.sources.feeds import read_report
from gridtally.sources.publish import write_file
from gridtally.sources.tables import Tables


def join_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Join enriched customers to their monthly usage and reading counts."""
    tables = Tables(spark, folder)
    return reconciliation.join_usage(tables.enriched_customers, tables.monthly_usage)


def account_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's monthly usage with its industry, ZIP, county and service area."""
    return Tables(spark, folder).usage_report


def account_usage_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write ``account_usage`` to a single tab-separated file and read it back."""
    target = target or f"{create_scratch_folder(spark, 'report')}/account_usage.csv"
    write_file(account_usage(spark, folder), ACCOUNT_USAGE, target)
    return read_report(spark, target, ACCOUNT_USAGE)


def reconcile_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Join account usage to filed totals by month, industry and county."""
    return _reconcile(Tables(spark, folder), "month", "industry", "county")


def reconcile_by_month_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Join account usage to filed totals by month and industry, across all counties."""
    return _reconcile(Tables(spark, folder), "month", "industry")


def reconcile_by_industry_county(spark: SparkSession, folder: str) -> DataFrame:
    """Join account usage to filed totals by industry and county, across all months."""
    return _reconcile(Tables(spark, folder), "industry", "county")


def reconcile_by_county_month(spark: SparkSession, folder: str) -> DataFrame:
    """Join account usage to filed totals by county and month, across all industries."""
    return _reconcile(Tables(spark, folder), "county", "month")


def reconciliation_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare metered and filed kWh by month, industry and county, including unmatched cells."""
    tables = Tables(spark, folder)
    return reconciliation.compute_variance(tables.usage_report, tables.filing_totals)


def unreconciled_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how much metered usage is reconciled each month and where the rest is dropped."""
    tables = Tables(spark, folder)
    return reconciliation.summarize_usage_outcomes(
        tables.monthly_usage, tables.customers, tables.lookups, tables.filing_totals
    )


def double_counted_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Find usage that the report double-counts because of duplicate customers or lookup keys."""
    tables = Tables(spark, folder)
    return reconciliation.find_double_counted_usage(
        tables.monthly_usage, tables.customers, tables.lookups
    )


def allocate_filed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each filed total across its metered accounts so the amounts are additive."""
    tables = Tables(spark, folder)
    return reconciliation.allocate_totals(tables.usage_report, tables.filing_totals)


def usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up usage by month, county and sector, counting each account once per subtotal."""
    return reconciliation.build_usage_rollup(account_usage(spark, folder))


def top_accounts_by_county(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top accounts by usage per county and month, with their share of the total."""
    return reconciliation.get_top_accounts(account_usage(spark, folder), count)


def release_public_usage(
    spark: SparkSession,
    folder: str,
    min_accounts: int = 5,
    max_share: float = 0.5,
    target: str | None = None,
) -> DataFrame:
    """Publish usage statistics in which no group is too small or dominated by one customer.

    Under ``target``, publishable groups are written to ``public/usage.csv`` and suppressed
    groups to ``internal/withheld.csv``.
    """
    target = target or create_scratch_folder(spark, "release")
    groups = assign_disclosure_groups(
        account_usage(spark, folder), min_accounts, max_share
    )
    is_suppressed = F.col("detail_level") == SUPPRESSED_LEVEL
    write_file(
        groups.filter(is_suppressed), WITHHELD_USAGE, f"{target}/internal/withheld.csv"
    )
    write_file(
        groups.filter(~is_suppressed), PUBLIC_USAGE, f"{target}/public/usage.csv"
    )
    return groups.filter(~is_suppressed)


def _reconcile(tables: Tables, *dimensions: str) -> DataFrame:
    return reconciliation.reconcile(
        tables.usage_report, tables.filing_totals, dimensions
    )
