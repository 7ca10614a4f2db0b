"""Transformations for utility energy sales filings, reported by month, county and industry."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.joins import broadcast_if_small
from gridtally.functions.codes import (
    checked_month,
    checked_year,
    county_code,
    filing_period,
)
from gridtally.functions.values import share_of, to_number
from gridtally.operators.customers import CALIFORNIA, State, in_state


def union_filings(feeds: Mapping[str, DataFrame], by_name: bool = False) -> DataFrame:
    """Union the feeds using the first feed's column names, adding each feed's key as ``utility``.

    Headers vary between utilities, so columns are matched by position unless ``by_name`` is set.
    """
    columns = next(iter(feeds.values())).columns
    if by_name:
        feeds = {utility: feed.select(columns) for utility, feed in feeds.items()}
    for utility, feed in feeds.items():
        if len(feed.columns) != len(columns):
            raise ValueError(
                f"the columns of {utility}, {feed.columns}, do not match {columns}"
            )
    tagged_feeds = (
        feed.toDF(*columns).select(F.lit(utility).alias("utility"), "*")
        for utility, feed in feeds.items()
    )
    return reduce(DataFrame.union, tagged_feeds)


def filed_amounts(filings: DataFrame) -> DataFrame:
    """Project each filing row to q_yearmonth, county_code, naics and a numeric qfer_kwh."""
    return filings.select(
        filing_period("filing_year", "filing_month").alias("q_yearmonth"),
        "county_code",
        "naics",
        to_number("kwh").alias("qfer_kwh"),
    )


def filing_totals(filings: DataFrame) -> DataFrame:
    """Compute sum_qfer_kwh by industry, county and month, including malformed and null keys."""
    return (
        filed_amounts(filings)
        .groupBy("naics", "county_code", "q_yearmonth")
        .agg(F.sum("qfer_kwh").alias("sum_qfer_kwh"))
    )


def filter_valid_lines(filings: DataFrame) -> DataFrame:
    """Cast year, month and kwh to numeric types and drop rows where any of them is invalid."""
    parsed_cols = {
        "filing_year": checked_year("filing_year"),
        "filing_month": checked_month("filing_month"),
        "kwh": to_number("kwh"),
    }
    return filings.withColumns(parsed_cols).dropna(subset=list(parsed_cols))


def find_invalid_lines(
    filings: DataFrame,
    industries: DataFrame,
    counties: DataFrame,
    state: State = CALIFORNIA,
) -> DataFrame:
    """Return the original rows that fail validation, listing the failed checks in ``faults``."""
    known_counties = in_state(counties, state).select(
        county_code("fips_county", state.county_code_length).alias("known_county")
    )
    known_industries = industries.select(F.col("naics").alias("known_naics"))
    checks = {
        "year": checked_year("filing_year"),
        "month": checked_month("filing_month"),
        "county": F.col("known_county"),
        "naics": F.col("known_naics"),
        "kwh": to_number("kwh"),
    }
    errors = F.concat_ws(
        ",", *[F.when(value.isNull(), name) for name, value in checks.items()]
    )
    return (
        filings.join(
            broadcast_if_small(known_counties.distinct()),
            F.col("county_code") == F.col("known_county"),
            "left",
        )
        .join(
            broadcast_if_small(known_industries.distinct()),
            F.col("naics") == F.col("known_naics"),
            "left",
        )
        .select(*filings.columns, errors.alias("faults"))
        .filter(F.col("faults") != "")
    )


def compute_quarterly_growth(filings: DataFrame, utilities: Sequence[str]) -> DataFrame:
    """Compute quarterly totals, utility subtotals and YoY growth ratios by industry and county."""
    utility_sums = [
        F.sum(F.when(F.col("utility") == utility, F.col("kwh"))).alias(f"{utility}_kwh")
        for utility in utilities
    ]
    quarter = F.ceil(F.col("filing_month") / 3).cast("int").alias("filing_quarter")
    prior_year_window = (
        Window.partitionBy("naics", "county_code", "filing_quarter")
        .orderBy("filing_year")
        .rangeBetween(-1, -1)
    )
    return (
        filter_valid_lines(filings)
        .groupBy("naics", "county_code", "filing_year", quarter)
        .agg(F.sum("kwh").alias("filed_kwh"), *utility_sums)
        .withColumn("prior_year_kwh", F.max("filed_kwh").over(prior_year_window))
        .withColumn("growth_ratio", share_of("filed_kwh", "prior_year_kwh"))
    )
