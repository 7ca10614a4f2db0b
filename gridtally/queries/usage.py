"""Usage and load queries: totals, load profiles and peak demand."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions import codes
from gridtally.functions.times import year_month
from gridtally.operators import load, usage
from gridtally.operators.customers import get_account_sectors, get_account_groups
from gridtally.operators.estimates import fill_gaps_aggregated
from gridtally.sources.tables import Tables


def monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and estimated usage per account and month from the archived readings."""
    return Tables(spark, folder).monthly_usage.drop("readings")


def filled_monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage per account and month, computed directly from gap-filled raw readings."""
    tables = Tables(spark, folder)
    filled_df = fill_gaps_aggregated(tables.readings, tables.calendar)
    return usage.monthly_usage(filled_df, "ts", copies="copies")


def usage_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid archived usage reading with its reporting month."""
    usage_df = usage.parse_usage_rows(Tables(spark, folder)["archived_readings"])
    return usage_df.select(
        "account_id", "read_day", year_month("read_day").alias("year_month"), "kwh"
    )


def estimated_kwh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid archived usage reading with ``estimated_kwh``, null unless estimated."""
    usage_df = usage.parse_usage_rows(Tables(spark, folder)["archived_readings"])
    return usage_df.withColumn("estimated_kwh", codes.estimated_kwh("status", "kwh"))


def rolling_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily usage with its trailing seven-day mean and month-to-date total."""
    tables = Tables(spark, folder)
    return usage.compute_rolling_usage(
        fill_gaps_aggregated(tables.readings, tables.calendar)
    )


def sector_load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sector's mean 96-interval load profile for weekdays, weekends and holidays."""
    tables = Tables(spark, folder)
    sectors_df = get_account_sectors(tables.customers, tables["industry_codes"])
    return load.compute_sector_profiles(tables.readings, sectors_df, tables.calendar)


def monthly_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return peak 15-minute demand, its start time and the load factor per account and month."""
    return load.compute_monthly_peaks(Tables(spark, folder).readings)


def coincident_peak_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's share of its service area's monthly 15-minute peak."""
    tables = Tables(spark, folder)
    areas_df = get_account_groups(
        tables.enriched_customers, "electric_utility_service_area"
    )
    return load.compute_coincident_peaks(
        tables.readings, areas_df.toDF("account_id", "service_area")
    )


def approx_kwh_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and upper kWh quantiles per sector and hour, as plausibility thresholds."""
    tables = Tables(spark, folder)
    sectors_df = get_account_sectors(tables.customers, tables["industry_codes"])
    return load.compute_kwh_quantiles(tables.readings, sectors_df)
