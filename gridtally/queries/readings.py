"""Queries that parse, validate and flag raw readings."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.common.scratch import create_scratch_folder
from gridtally.layouts import RAW_READINGS
from gridtally.operators import readings
from gridtally.operators.readings import FILE_ACCOUNT_KEYS
from gridtally.plans.quarantine import Quarantine
from gridtally.plans.reading_tables import REJECTED_READING
from gridtally.sources.tables import Tables


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the timestamp and numeric columns of raw rows; unparseable values become null."""
    parsed = readings.parse_readings(Tables(spark, folder)["meter_readings"])
    return parsed.select(*FILE_ACCOUNT_KEYS, "ts", "kwh", "peak_kwh", "is_valid")


def filter_valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return parsed readings that have an account ID and a valid timestamp."""
    return Tables(spark, folder).readings.select(
        *FILE_ACCOUNT_KEYS, "ts", "kwh", "peak_kwh"
    )


def quarantine_readings(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid raw rows with a rejection reason so the utility can resend them."""
    quarantine = Quarantine(
        spark, target or create_scratch_folder(spark, "quarantine"), REJECTED_READING
    )
    quarantine.put(
        readings.get_rejected_rows(Tables(spark, folder)["meter_readings"]), "backlog"
    )
    return quarantine.read().drop("delivery")


def drop_repeated_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Drop embedded header lines and rows with a null date from the archived readings."""
    return readings.drop_header_lines(Tables(spark, folder)["archived_readings"])


def flag_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid raw rows in the curated schema, with values unchanged and status ``N``."""
    valid_rows = readings.filter_valid_rows(Tables(spark, folder)["meter_readings"])
    return readings.flag_observed(valid_rows.select("source_file", *RAW_READINGS))


def format_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid readings with dates and times normalized to the standard format."""
    formatted = readings.format_readings(Tables(spark, folder).readings)
    return formatted.select("source_file", *RAW_READINGS)


def distinct_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate estimates in the archived readings, leaving observed rows unchanged."""
    return readings.deduplicate_estimates(Tables(spark, folder)["archived_readings"])
