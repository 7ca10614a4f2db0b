"""Gap detection and selection of donor days, the comparable days used to fill gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import calendar, estimates, gaps
from gridtally.sources.tables import Tables


def detect_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps of at least 20 minutes between readings, per file and account."""
    return gaps.detect_gaps(Tables(spark, folder).readings)


def generate_missing_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the timestamp of each missing reading."""
    return estimates.find_missing_slots(Tables(spark, folder).readings)


def classify_days(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each day in the readings' date range as a holiday, weekend day or weekday."""
    return _get_calendar_for_readings(Tables(spark, folder)).select(
        "calendar_date", "day_class"
    )


def weekday_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Return three prior weekdays for each weekday in the readings' date range."""
    return _get_donor_days(Tables(spark, folder), calendar.WEEKDAY)


def weekend_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Return three prior weekend days for each weekend day in the readings' date range."""
    return _get_donor_days(Tables(spark, folder), calendar.WEEKEND)


def holiday_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Return three prior non-working days for each holiday in the readings' date range."""
    return _get_donor_days(Tables(spark, folder), calendar.HOLIDAY)


def expand_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each missing slot into the donor timestamps used to estimate it."""
    tables = Tables(spark, folder)
    return estimates.expand_donors(
        estimates.find_missing_slots(tables.readings), tables.calendar
    )


def _get_calendar_for_readings(tables: Tables) -> DataFrame:
    return calendar.get_calendar_for_readings(tables.readings, tables.calendar)


def _get_donor_days(tables: Tables, day_class: str) -> DataFrame:
    return (
        _get_calendar_for_readings(tables)
        .filter(F.col("day_class") == day_class)
        .drop("day_class")
    )
