"""Queries that union, aggregate and validate the utilities' monthly filings."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions import codes
from gridtally.operators import filings
from gridtally.sources.tables import UTILITIES, Tables


def union_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Union both utilities' filings under a common schema."""
    return Tables(spark, folder).filings


def pad_month(spark: SparkSession, folder: str) -> DataFrame:
    """Add the filing month, zero-padded to two characters."""
    return union_filings(spark, folder).withColumn(
        "month_part", codes.pad_month("filing_month")
    )


def short_year(spark: SparkSession, folder: str) -> DataFrame:
    """Add the filing year without its century digits."""
    return union_filings(spark, folder).withColumn(
        "year_part", codes.short_year("filing_year")
    )


def filing_month(spark: SparkSession, folder: str) -> DataFrame:
    """Add the ``yyMM`` period key used to aggregate filing lines."""
    period = codes.filing_period("filing_year", "filing_month")
    return union_filings(spark, folder).withColumn("q_yearmonth", period)


def project_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Select the month, county, industry and amount of each filing line."""
    return filings.filed_amounts(union_filings(spark, folder))


def filing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum both utilities' filed kWh by industry, county and month."""
    return Tables(spark, folder).filing_totals


def validate_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return filing lines with an invalid period, county, industry or amount."""
    tables = Tables(spark, folder)
    return filings.find_invalid_lines(
        tables.filings, tables["industry_codes"], tables["county_codes"]
    )


def quarterly_filing_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quarterly totals and year-over-year growth by industry and county."""
    return filings.compute_quarterly_growth(union_filings(spark, folder), UTILITIES)
