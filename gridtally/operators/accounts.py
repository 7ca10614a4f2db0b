"""Counting, sampling and linking of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.common.components import find_connected_components
from gridtally.common.joins import attach
from gridtally.common.ranking import with_running_totals
from gridtally.functions.codes import normalised_address
from gridtally.functions.values import is_filled

# 2**14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
_SKETCH_BITS = 14
# Each stratum is ranked in 2**12 buckets of the sampling hash.
_BAND_BITS = 12


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of account ids for each read_day."""
    return (
        readings.groupBy(F.to_date("ts").alias("read_day"), "account_id")
        .agg(F.count("*").alias("readings"))
        .groupBy("read_day")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_agg("account_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_reporting_accounts(sketches: DataFrame) -> DataFrame:
    """Return reading counts and approximate distinct accounts per day, per month and overall."""
    aggregates = (
        F.zeroifnull(F.sum("readings")).alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"),
    )
    day = F.col("read_day").cast("string")
    periods = F.create_map(
        F.lit("day"), day, F.lit("month"), F.substring_index(day, "-", 2)
    )
    by_period = (
        sketches.select(
            "readings", "sketch", F.explode(periods).alias("grain", "period_label")
        )
        .groupBy("grain", "period_label")
        .agg(*aggregates)
    )
    overall_labels = F.lit("all").alias("grain"), F.lit("all").alias("period_label")
    return by_period.unionByName(sketches.agg(*overall_labels, *aggregates))


def find_heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the accounts that make up at least ``min_share`` of all rows with an account id.

    Partial aggregation reduces the rows to one count per account and task before the shuffle, so
    exact counts cost little more than a sketch would.
    """
    valid_rows = raw.filter(is_filled("account_id"))
    counts = valid_rows.groupBy("account_id").agg(F.count("*").alias("account_rows"))
    total = counts.agg(F.sum("account_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        F.col("account_rows") / F.col("total_rows") >= min_share
    )


def sample_by_industry(
    customers: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Return a sample of accounts stratified by industry, with sample weights.

    Exactly one in ``sampling_interval`` accounts is sampled per stratum, rounded up. An account's
    stratum is its minimum naics. Accounts are ranked by a hash of the seed and their id, so the
    sample is independent of row order and task retries.
    """
    accounts = (
        customers.filter(is_filled("account_id"))
        .groupBy("account_id")
        .agg(F.min("naics").alias("naics"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "account_id"))
    )
    bucket = F.shiftright("draw", 64 - _BAND_BITS)
    ranked = with_running_totals(
        accounts, ["naics"], bucket, ["draw", "account_id"], F.lit(1)
    )
    sample_size = F.ceil(F.col("total") / sampling_interval)
    return ranked.filter(F.col("position") <= sample_size).select(
        "account_id",
        "naics",
        F.col("total").alias("stratum_accounts"),
        (F.col("total") / sample_size).alias("sample_weight"),
    )


def link_by_address(customers: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared address, labelled by their minimum id.

    Addresses without a digit are placeholders and are ignored. Each account is linked only to the
    minimum account id at its address, so a common address adds a star of edges instead of all pairs.
    """
    valid_customers = customers.filter(is_filled("account_id"))
    sites = valid_customers.filter(F.col("service_address").rlike("[0-9]")).select(
        F.col("account_id").alias("node"),
        normalised_address("service_address").alias("address"),
    )
    min_accounts = sites.groupBy("address").agg(F.min("node").alias("other"))
    components = find_connected_components(
        attach(sites, min_accounts, "address").select("node", "other")
    )
    members = (
        valid_customers.select("account_id")
        .distinct()
        .join(components, F.col("account_id") == F.col("node"), "left")
        .select("account_id", F.coalesce("root", "account_id").alias("group_id"))
    )
    group_sizes = components.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_with_size = attach(members, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
    return members_with_size.select("account_id", "group_id", "group_size")
