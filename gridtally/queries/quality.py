"""Data quality checks on readings: completeness, consistency, plausibility and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import audit, comparisons, deliveries, quality
from gridtally.sources.tables import Tables


def file_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, blank, negative, duplicate, off-grid and out-of-order readings per file."""
    return deliveries.build_file_scorecard(Tables(spark, folder)["meter_readings"])


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's coverage of the 96 daily intervals, including days with no data."""
    return quality.compute_daily_completeness(Tables(spark, folder).readings)


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find account and timestamp pairs with conflicting kWh values."""
    return quality.find_conflicting_readings(Tables(spark, folder).readings)


def flatline_runs(spark: SparkSession, folder: str, min_length: int = 8) -> DataFrame:
    """Detect long runs of identical consecutive kWh values, a sign of stuck or dead meters."""
    return quality.detect_flatline_runs(Tables(spark, folder).readings, min_length)


def spike_readings(spark: SparkSession, folder: str, factor: float = 5.0) -> DataFrame:
    """Detect readings above ``factor`` times the account's donor-day mean for that time of day."""
    tables = Tables(spark, folder)
    return comparisons.detect_spikes(tables.readings, tables.calendar, factor)


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect collection outages: periods in which most of a feed's accounts have no readings."""
    return deliveries.detect_feed_outages(Tables(spark, folder).readings)


def delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery latency per feed and day, to show when a day is safe to curate."""
    return deliveries.compute_delivery_latency(Tables(spark, folder).readings)


def estimator_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the three-day estimator against observed readings."""
    tables = Tables(spark, folder)
    return comparisons.backtest(tables.readings, tables.calendar)


def audit_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find files whose row count changed between runs, a sign of late or truncated data."""
    return audit.count_changes(Tables(spark, folder)["audit_log"])
