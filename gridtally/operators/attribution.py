"""Attribute each reading once, to its account's industry and county as of the reading date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.customers import Lookups, enrich
from gridtally.operators.usage import monthly_usage


def usage_by_version(
    usage: DataFrame, history: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return monthly usage per account and ``history`` version, with that version's placement.

    Dates before an account's first version are attributed to that version. Unlike the usage report,
    this never drops or duplicates usage, so an account's rows for a month sum to its total.
    Readings are pre-aggregated by day, which bounds the rows per account in the version join.
    """
    daily_usage = monthly_usage(usage, by=["read_day"]).withColumnRenamed(
        "account_id", "user"
    )
    day = F.col("read_day")
    join_condition = (
        (F.col("user") == F.col("account_id"))
        & ((F.col("version_no") == 1) | (day >= F.col("valid_from")))
        & (F.isnull("valid_to") | (day < F.col("valid_to")))
    )
    return (
        daily_usage.join(_with_placement(history, lookups), join_condition, "left")
        .fillna({"placement": "no_customer"})
        .groupBy(
            "user", "year_month", "version_no", "naics", "county_code", "placement"
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("sum_kwh", "sum_extrapolated_value"))
        )
        .withColumnRenamed("user", "account_id")
    )


def _with_placement(history: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the placement status, and county_code for versions that match exactly one code."""
    version_keys = ["account_id", "version_no"]
    county_codes = (
        enrich(history, lookups, carry=["version_no"])
        .groupBy(version_keys)
        .agg(
            F.min("fips_county").alias("lowest"), F.max("fips_county").alias("highest")
        )
    )
    is_unique = F.col("lowest") == F.col("highest")
    return history.join(county_codes, version_keys, "left").withColumns(
        {
            "county_code": F.when(is_unique, F.col("lowest")),
            "placement": F.when(is_unique, "placed")
            .when(~is_unique, "ambiguous")
            .otherwise("unmatched"),
        }
    )
