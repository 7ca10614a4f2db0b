"""Queries for counting, sampling and linking accounts."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.common.scratch import create_scratch_folder
from gridtally.functions.times import year_month
from gridtally.operators import accounts
from gridtally.sources.stored import StoredTable
from gridtally.sources.tables import Tables


def approx_reporting_accounts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate daily, monthly and overall distinct accounts from sketches written to ``target``."""
    schema = "read_day date, readings bigint, sketch binary"
    target = target or create_scratch_folder(spark, "sketches")
    sketch_table = StoredTable(spark, target, schema, year_month("read_day"))
    sketch_table.overwrite(
        accounts.build_daily_sketches(Tables(spark, folder).readings)
    )
    return accounts.estimate_reporting_accounts(sketch_table.read())


def approx_heavy_accounts(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter account IDs in the raw rows, such as IDs shared by many meters."""
    return accounts.find_heavy_hitters(
        Tables(spark, folder)["meter_readings"], min_share
    )


def sample_accounts_by_industry(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 10% sample of accounts, stratified by industry, with sampling weights."""
    return accounts.sample_by_industry(Tables(spark, folder).customers, seed=seed)


def link_accounts_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts connected by shared addresses, to track sites across account changes."""
    return accounts.link_by_address(Tables(spark, folder).customers)
