"""Enrich customers with industry and county data, and track their change history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.joins import attach, broadcast_if_small
from gridtally.functions.codes import county_code, zip_of
from gridtally.functions.values import is_filled

ENRICHED_COLUMNS = (
    "account_id",
    "naics_cis",
    "zip",
    "service_address",
    "fips_county",
    "naics_description",
    "major_sector",
    "naics_category",
    "electric_utility_service_area",
    "naics_ab1",
    "county",
)


@dataclass(frozen=True)
class State:
    """The reporting state, with its name in the county lookup and its code in addresses.

    Its filings identify a county by the first ``county_code_length`` characters of the FIPS code.
    """

    name: str = "California"
    code: str = "CA"
    county_code_length: int = 4


CALIFORNIA = State()


@dataclass(frozen=True)
class Lookups:
    """The industry, ZIP and county lookup tables. Their keys need not be unique."""

    industries: DataFrame
    zip_areas: DataFrame
    counties: DataFrame
    state: State = CALIFORNIA


def with_zip(customers: DataFrame, state: State = CALIFORNIA) -> DataFrame:
    """Add the zip parsed from the end of the service address."""
    return customers.withColumn("zip", zip_of("service_address", state.code))


def join_industry(customers: DataFrame, industries: DataFrame) -> DataFrame:
    """Inner join customers to the industry lookup on naics."""
    return customers.join(broadcast_if_small(industries), "naics")


def join_zip(customers: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Inner join customers to the ZIP lookup, adding county and service area."""
    return customers.join(broadcast_if_small(zip_areas), "zip")


def join_county(
    customers: DataFrame, counties: DataFrame, state: State = CALIFORNIA
) -> DataFrame:
    """Inner join on county name, adding the filing code (fips_county) and state of every match."""
    county_codes = counties.select(
        F.col("county_name").alias("county"),
        county_code("fips_county", state.county_code_length).alias("fips_county"),
        "state_name",
    )
    return customers.join(broadcast_if_small(county_codes), "county")


def in_state(df: DataFrame, state: State = CALIFORNIA) -> DataFrame:
    """Filter rows to one state; county names are not unique across states."""
    return df.filter(F.col("state_name") == state.name)


def enrich(
    customers: DataFrame, lookups: Lookups, carry: Sequence[str] = ()
) -> DataFrame:
    """Add ZIP, industry, county, county code and service area to each customer row.

    Returns one row per matching combination: unmatched customers are dropped (see
    ``find_match_failures``), and duplicate customers or lookup keys fan out. ``carry`` lists
    additional customer columns to pass through.
    """
    state = lookups.state
    with_industry = join_industry(with_zip(customers, state), lookups.industries)
    with_zip_area = join_zip(with_industry, lookups.zip_areas)
    with_county = join_county(with_zip_area, in_state(lookups.counties, state), state)
    return with_county.withColumnRenamed("naics", "naics_cis").select(
        *ENRICHED_COLUMNS, *carry
    )


def find_match_failures(customers: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the customer rows that ``enrich`` drops, with the first failed lookup as the reason."""
    industries = lookups.industries.select(
        "naics", F.lit(True).alias("has_industry")
    ).distinct()
    zips = (
        lookups.zip_areas.join(
            lookups.counties, F.col("county") == F.col("county_name"), "left"
        )
        .groupBy("zip")
        .agg(
            (F.count("county_name") > 0).alias("has_county"),
            (F.count_if(F.col("state_name") == lookups.state.name) > 0).alias(
                "has_state"
            ),
        )
    )
    reason = (
        F.when(F.col("has_industry").isNull(), "industry")
        .when(F.col("has_county").isNull(), "zip")
        .when(~F.col("has_county"), "county")
        .when(~F.col("has_state"), "state")
    )
    customers_with_zip = with_zip(customers, lookups.state)
    with_match_flags = attach(
        attach(customers_with_zip, industries, "naics", "left"), zips, "zip", "left"
    )
    return with_match_flags.select(
        "account_id", "service_address", "naics", "zip", reason.alias("reason")
    ).filter("reason is not null")


def find_ambiguous_keys(customers: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the lookup keys that cause join fan-out, with the number of customer_rows affected.

    If a key's lookup_rows have a single variant, they are exact duplicates and safe to deduplicate;
    keys with multiple variants need manual review.
    """
    customers_with_zip = with_zip(customers, lookups.state)
    zip_counties = lookups.zip_areas.select("zip", "county").distinct()
    counties = in_state(lookups.counties, lookups.state).withColumnRenamed(
        "county_name", "county"
    )

    def find_duplicate_keys(
        key: str, lookup: DataFrame, customer_rows: DataFrame
    ) -> DataFrame:
        lookup_counts = lookup.groupBy(key).agg(
            F.count("*").alias("lookup_rows"),
            F.count_distinct(F.struct(*lookup.columns)).alias("variants"),
        )
        customer_counts = customer_rows.groupBy(key).agg(
            F.count("*").alias("customer_rows")
        )
        duplicates = lookup_counts.filter("lookup_rows > 1").join(customer_counts, key)
        return duplicates.select(F.lit(key).alias("key_column"), "*").withColumnRenamed(
            key, "key_value"
        )

    return (
        find_duplicate_keys("naics", lookups.industries, customers)
        .union(find_duplicate_keys("zip", lookups.zip_areas, customers_with_zip))
        .union(
            find_duplicate_keys(
                "county", counties, join_zip(customers_with_zip, zip_counties)
            )
        )
    )


def get_account_sectors(customers: DataFrame, industries: DataFrame) -> DataFrame:
    """Return the distinct (account_id, major_sector) pairs across all customer rows."""
    with_sector = join_industry(customers, industries.select("naics", "major_sector"))
    return get_account_groups(with_sector, "major_sector")


def get_account_groups(customers: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct non-null pairs of account_id and ``group_col``."""
    return customers.select("account_id", group_col).dropna().distinct()


def current_rows(extracts: DataFrame) -> DataFrame:
    """Return each account's row from its latest extract, with its earliest first_extract_date.

    Ties are broken by the greatest address, then naics, then feed, so the result is independent of
    row order and can be merged with further extracts.
    """
    latest = F.max(F.struct("extract_date", "service_address", "naics", "feed"))
    return (
        extracts.groupBy("account_id")
        .agg(
            latest.alias("latest"),
            F.min("first_extract_date").alias("first_extract_date"),
        )
        .select("account_id", "latest.*", "first_extract_date")
    )


def build_customer_versions(extracts: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions of each account's address and naics; valid_to is exclusive.

    Duplicates within an extract resolve to the greatest address, then naics. Absence from an
    extract does not close a version, and reverting to earlier values creates a new one.
    """
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    return (
        extracts.filter(is_filled("account_id"))
        .groupBy("account_id", F.col("extract_date").alias("valid_from"))
        .agg(F.max(F.struct("service_address", "naics")).alias("details"))
        .withColumn(
            "unchanged",
            F.col("details").eqNullSafe(F.lag("details").over(account_window)),
        )
        .filter(~F.col("unchanged"))
        .select(
            "account_id",
            F.row_number().over(account_window).alias("version_no"),
            "details.*",
            "valid_from",
            F.lead("valid_from").over(account_window).alias("valid_to"),
        )
    )
