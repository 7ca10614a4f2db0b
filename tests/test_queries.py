"""Compare every query that can be expressed in SQL against its reference SQL."""

import pytest

from gridtally.queries import (
    accounts,
    accounts_sql,
    customers,
    customers_sql,
    estimates,
    estimates_sql,
    filings,
    filings_sql,
    gaps,
    gaps_sql,
    quality,
    quality_sql,
    readings,
    readings_sql,
    reconciliation,
    reconciliation_sql,
    usage,
    usage_sql,
)
from tests.support import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    accounts.approx_heavy_accounts: accounts_sql.HEAVY_ACCOUNTS,
    accounts.link_accounts_by_address: accounts_sql.LINKED_ACCOUNTS,
    customers.extract_zip: customers_sql.CUSTOMER_ZIPS,
    customers.join_industry: customers_sql.CUSTOMER_INDUSTRIES,
    customers.join_zip: customers_sql.CUSTOMER_AREAS,
    customers.join_county: customers_sql.CUSTOMER_COUNTIES,
    customers.filter_state: customers_sql.CUSTOMERS_IN_STATE,
    customers.county_code: customers_sql.ACCOUNT_COUNTY_CODES,
    customers.enrich_customers: customers_sql.ENRICHED_CUSTOMERS,
    customers.customer_match_failures: customers_sql.MATCH_FAILURES,
    customers.ambiguous_lookup_keys: customers_sql.AMBIGUOUS_KEYS,
    estimates.lookup_donors: estimates_sql.DONOR_SUMS,
    estimates.estimate_missing_readings: estimates_sql.ESTIMATES,
    estimates.estimate_lineage: estimates_sql.ESTIMATE_LINEAGE,
    estimates.flag_estimated: estimates_sql.ESTIMATED_READINGS,
    estimates.union_readings: estimates_sql.FILLED_READINGS,
    estimates.curate_readings: estimates_sql.CURATED_ROWS,
    estimates.redundant_estimates: estimates_sql.REDUNDANT_ESTIMATES,
    estimates.estimate_across_files: estimates_sql.POOLED_ESTIMATES,
    estimates.estimate_blank_readings: estimates_sql.BLANK_ESTIMATES,
    estimates.interpolate_short_gaps: estimates_sql.INTERPOLATED_SLOTS,
    filings.union_filings: filings_sql.FILINGS,
    filings.pad_month: filings_sql.PADDED_MONTHS,
    filings.short_year: filings_sql.SHORT_YEARS,
    filings.filing_month: filings_sql.FILING_PERIODS,
    filings.project_filings: filings_sql.FILED_AMOUNTS,
    filings.filing_totals: filings_sql.FILING_TOTALS,
    filings.validate_filings: filings_sql.INVALID_LINES,
    filings.quarterly_filing_growth: filings_sql.QUARTERLY_GROWTH,
    gaps.detect_gaps: gaps_sql.GAPS,
    gaps.generate_missing_slots: gaps_sql.MISSING_SLOTS,
    gaps.classify_days: gaps_sql.DAY_CLASSES,
    gaps.weekday_donors: gaps_sql.WEEKDAY_DONORS,
    gaps.weekend_donors: gaps_sql.WEEKEND_DONORS,
    gaps.holiday_donors: gaps_sql.HOLIDAY_DONORS,
    gaps.expand_donors: gaps_sql.DONOR_TIMES,
    quality.file_quality_scorecard: quality_sql.FILE_SCORECARD,
    quality.daily_completeness: quality_sql.DAILY_COMPLETENESS,
    quality.conflicting_readings: quality_sql.CONFLICTS,
    quality.flatline_runs: quality_sql.FLATLINE_RUNS,
    quality.spike_readings: quality_sql.SPIKES,
    quality.feed_outages: quality_sql.FEED_OUTAGES,
    quality.delivery_latency: quality_sql.DELIVERY_LATENCY,
    quality.estimator_backtest: quality_sql.BACKTEST,
    quality.audit_count_changes: quality_sql.COUNT_CHANGES,
    readings.parse_readings: readings_sql.PARSED_READINGS,
    readings.filter_valid_readings: readings_sql.TYPED_READINGS,
    readings.quarantine_readings: readings_sql.REJECTED_READINGS,
    readings.drop_repeated_headers: readings_sql.ARCHIVE_WITHOUT_HEADERS,
    readings.flag_observed: readings_sql.OBSERVED_ROWS,
    readings.format_readings: readings_sql.FORMATTED_READINGS,
    readings.distinct_estimates: readings_sql.ARCHIVE_WITH_DISTINCT_ESTIMATES,
    reconciliation.join_usage: reconciliation_sql.CUSTOMER_USAGE,
    reconciliation.account_usage_report: reconciliation_sql.ACCOUNT_USAGE,
    reconciliation.account_usage: reconciliation_sql.ACCOUNT_USAGE,
    reconciliation.reconcile_by_cell: reconciliation_sql.RECONCILIATION,
    reconciliation.reconcile_by_month_industry: reconciliation_sql.BY_MONTH_INDUSTRY,
    reconciliation.reconcile_by_industry_county: reconciliation_sql.BY_INDUSTRY_COUNTY,
    reconciliation.reconcile_by_county_month: reconciliation_sql.BY_COUNTY_MONTH,
    reconciliation.reconciliation_variance: reconciliation_sql.VARIANCE,
    reconciliation.unreconciled_usage: reconciliation_sql.USAGE_OUTCOMES,
    reconciliation.double_counted_usage: reconciliation_sql.DOUBLE_COUNTED,
    reconciliation.allocate_filed_totals: reconciliation_sql.ALLOCATED_TOTALS,
    reconciliation.usage_rollup: reconciliation_sql.USAGE_ROLLUP,
    reconciliation.top_accounts_by_county: reconciliation_sql.TOP_ACCOUNTS,
    reconciliation.release_public_usage: reconciliation_sql.PUBLIC_USAGE,
    usage.usage_month: usage_sql.USAGE_MONTHS,
    usage.estimated_kwh: usage_sql.ESTIMATED_KWH,
    usage.monthly_usage: usage_sql.MONTHLY_USAGE,
    usage.filled_monthly_usage: usage_sql.FILLED_MONTHLY_USAGE,
    usage.rolling_daily_usage: usage_sql.ROLLING_USAGE,
    usage.sector_load_profiles: usage_sql.SECTOR_PROFILES,
    usage.monthly_peak_demand: usage_sql.MONTHLY_PEAKS,
    usage.coincident_peak_shares: usage_sql.PEAK_SHARES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)


def test_every_reference_query_returns_rows_on_edge_case_tables(awkward_tables):
    empty_queries = [
        query
        for query, sql in SQL_BY_QUERY.items()
        if not run_sql(sql, awkward_tables).num_rows
    ]
    assert empty_queries == []
