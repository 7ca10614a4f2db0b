"""Estimates for missing and blank readings."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.times import HOUR
from gridtally.functions.values import to_number
from gridtally.layouts import CURATED_READINGS
from gridtally.operators import estimates, readings
from gridtally.operators.gaps import GapRule
from gridtally.operators.readings import ACCOUNT_KEYS, FILE_ACCOUNT_KEYS
from gridtally.sources.tables import Tables


def estimate_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each missing reading as the mean at the same time of day on three donor days."""
    tables = Tables(spark, folder)
    return estimates.estimate_missing(tables.readings, tables.calendar)


def lookup_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and sum of observed donor readings per missing slot and donor day."""
    tables = Tables(spark, folder)
    slots = estimates.find_missing_slots(
        estimates.aggregate_observed_readings(tables.readings)
    )
    donors = estimates.lookup_donors(slots, tables.readings, tables.calendar)
    return donors.select(
        *FILE_ACCOUNT_KEYS, "ts", "donor_ts", "donor_readings", "donor_sum"
    )


def estimate_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the donor readings used for each estimate, as an audit trail."""
    tables = Tables(spark, folder)
    return estimates.build_estimate_lineage(tables.readings, tables.calendar)


def flag_estimated(spark: SparkSession, folder: str) -> DataFrame:
    """Convert estimates to the readings schema, with status ``Y``."""
    return readings.flag_estimated(estimate_missing_readings(spark, folder))


def union_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Union valid readings with gap estimates, distinguished by the status column."""
    tables = Tables(spark, folder)
    return estimates.fill_gaps(tables.readings, tables.calendar)


def curate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows curation would write for all source files, with numeric kWh columns."""
    tables = Tables(spark, folder)
    curated = estimates.fill_raw_gaps(tables["meter_readings"], tables.calendar)
    numeric_cols = {name: to_number(name) for name in ("kwh", "peak_kwh")}
    return curated.withColumns(numeric_cols).select("source_file", *CURATED_READINGS)


def redundant_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Find estimates that inflate usage because another file has the observed reading."""
    tables = Tables(spark, folder)
    estimated = estimates.estimate_missing(tables.readings, tables.calendar)
    return estimates.find_redundant_estimates(estimated, tables.readings)


def estimate_across_files(
    spark: SparkSession, folder: str, max_gap_hours: int = 168
) -> DataFrame:
    """Estimate missing readings per account across files, skipping gaps over ``max_gap_hours``."""
    tables = Tables(spark, folder)
    rule = GapRule(max_seconds=max_gap_hours * HOUR)
    estimated = estimates.estimate_missing(
        tables.readings, tables.calendar, ACCOUNT_KEYS, rule
    )
    return estimated.drop("day_class")


def estimate_blank_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate readings that were delivered without a valid kWh value."""
    tables = Tables(spark, folder)
    return estimates.estimate_blanks(tables.readings, tables.calendar)


def interpolate_short_gaps(
    spark: SparkSession, folder: str, max_seconds: int = 7200
) -> DataFrame:
    """Fill short gaps by linear interpolation between the adjacent readings."""
    return estimates.interpolate_gaps(Tables(spark, folder).readings, max_seconds)


def cascade_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate missing readings, reusing earlier estimates when an outage spans the donor days."""
    tables = Tables(spark, folder)
    direct_estimates = estimates.estimate_missing(tables.readings, tables.calendar)
    return estimates.cascade_estimates(direct_estimates, tables.calendar)
