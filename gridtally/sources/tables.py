"""Source data stored as a folder of Parquet tables, one ``<name>.parquet`` per table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridtally.common.storage import literal_pattern
from gridtally.operators.calendar import build_donor_calendar, parse_holiday_dates
from gridtally.operators.customers import Lookups, enrich
from gridtally.operators.filings import filing_totals, union_filings
from gridtally.operators.readings import parse_valid_readings
from gridtally.operators.reconciliation import build_usage_report
from gridtally.operators.usage import parse_usage_rows, monthly_usage

UTILITIES = ("north", "south")


class Tables:
    """The source tables in a folder, and the derived views that most queries use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            literal_pattern(f"{self._folder}/{name}.parquet")
        )

    @cached_property
    def readings(self) -> DataFrame:
        """The valid rows of meter_readings, parsed into typed columns."""
        return parse_valid_readings(self["meter_readings"])

    @cached_property
    def calendar(self) -> DataFrame:
        """The donor calendar built from the holidays in holiday_calendar."""
        return build_donor_calendar(parse_holiday_dates(self["holiday_calendar"]))

    @cached_property
    def customers(self) -> DataFrame:
        """The rows of all customer extracts."""
        return self["customer_accounts"]

    @cached_property
    def lookups(self) -> Lookups:
        """The industry, ZIP and county lookup tables."""
        return Lookups(self["industry_codes"], self["zip_areas"], self["county_codes"])

    @cached_property
    def enriched_customers(self) -> DataFrame:
        """Customers enriched with industry, county and service area."""
        return enrich(self.customers, self.lookups)

    @cached_property
    def monthly_usage(self) -> DataFrame:
        """Usage per account and month from archived_readings."""
        return monthly_usage(parse_usage_rows(self["archived_readings"]))

    @cached_property
    def usage_report(self) -> DataFrame:
        """Enriched customers joined with their monthly usage."""
        return build_usage_report(self.enriched_customers, self.monthly_usage)

    @cached_property
    def filings(self) -> DataFrame:
        """The union of both utilities' filing records."""
        return union_filings(
            {utility: self[f"filings_{utility}"] for utility in UTILITIES}
        )

    @cached_property
    def filing_totals(self) -> DataFrame:
        """Total filed energy per industry, county and month."""
        return filing_totals(self.filings)
