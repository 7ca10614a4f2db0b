"""Customer enrichment steps (industry and county) and lookup match diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.layouts import CUSTOMERS
from gridtally.operators import customers
from gridtally.sources.tables import Tables


def extract_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ZIP code from the end of each customer's service address."""
    return customers.with_zip(Tables(spark, folder).customers.select(*CUSTOMERS))


def join_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join customers to the industry lookup to add the industry description."""
    tables = Tables(spark, folder)
    return customers.join_industry(
        tables.customers.select(*CUSTOMERS), tables["industry_codes"]
    )


def join_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join customers to the ZIP lookup to add the county and service area."""
    return customers.join_zip(
        extract_zip(spark, folder), Tables(spark, folder)["zip_areas"]
    )


def join_county(spark: SparkSession, folder: str) -> DataFrame:
    """Join ZIP-matched customers to county codes on county name, across all states."""
    return customers.join_county(
        join_zip(spark, folder), Tables(spark, folder)["county_codes"]
    )


def filter_state(spark: SparkSession, folder: str) -> DataFrame:
    """Filter county-matched customer rows to California."""
    return customers.in_state(join_county(spark, folder))


def county_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct account and county code pairs under which usage is filed."""
    return customers.get_account_groups(filter_state(spark, folder), "fips_county")


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich customers with ZIP, industry, county, county code and service area."""
    return Tables(spark, folder).enriched_customers


def customer_match_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer rows dropped during enrichment, with the lookup that failed."""
    tables = Tables(spark, folder)
    return customers.find_match_failures(tables.customers, tables.lookups)


def ambiguous_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate lookup keys that cause duplicate customer rows in the reports."""
    tables = Tables(spark, folder)
    return customers.find_ambiguous_keys(tables.customers, tables.lookups)
