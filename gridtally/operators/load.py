"""Load research: load profiles, peak demand and coincident peak contributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.common.joins import broadcast_if_small, look_up
from gridtally.common.scratch import materialize
from gridtally.functions.times import (
    HOUR,
    QUARTER_HOUR,
    epoch_seconds,
    period_start,
    slot_of_day,
    year_month,
)
from gridtally.functions.values import share_of
from gridtally.operators.blocks import block_day, pack, slot_time, unpack
from gridtally.operators.calendar import with_day_class
from gridtally.operators.readings import ACCOUNT_KEYS, filter_non_null_kwh


def _peak_sort_key(load: Column, start: Column) -> Column:
    """Build a struct whose max selects the highest-load interval, breaking ties by earliest start.

    Loads are compared at six decimals so floating-point summation order cannot affect the result.
    """
    rounded = F.round(load, 6).alias("height")
    tiebreaker = (-epoch_seconds(start)).alias("earliness")
    return F.struct(rounded, tiebreaker, start.alias("start"), load.alias("load"))


def compute_sector_profiles(
    readings: DataFrame, sectors: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the mean and standard deviation of kwh by sector, day class and 15-minute slot.

    Readings are pre-aggregated per account before the join to sectors. The sector variance is then
    derived by combining the within-account and between-account variances.
    """
    keys = ["major_sector", "day_class", "slot_of_day"]
    count = F.col("count")
    acct_mean = F.col("own_mean")
    profiles = materialize(
        with_day_class(filter_non_null_kwh(readings), calendar)
        .groupBy("account_id", "day_class", slot_of_day("ts").alias("slot_of_day"))
        .agg(
            F.count("*").alias("count"),
            F.avg("kwh").alias("own_mean"),
            F.var_pop("kwh").alias("own_variance"),
        )
        .join(sectors, "account_id")
    )
    means = profiles.groupBy(keys).agg(
        (F.sum(count * acct_mean) / F.sum(count)).alias("mean_kwh")
    )
    sum_of_squares = F.sum(
        count * (F.col("own_variance") + (acct_mean - F.col("mean_kwh")) ** 2)
    )
    return (
        look_up(profiles, means, keys)
        .groupBy(keys)
        .agg(
            F.sum(count).alias("readings"),
            F.count("*").alias("accounts"),
            F.max("mean_kwh").alias("mean_kwh"),
            F.sqrt(share_of(sum_of_squares, F.sum(count) - 1)).alias("stddev_kwh"),
        )
    )


def compute_monthly_peaks(readings: DataFrame) -> DataFrame:
    """Compute each account's monthly peak 15-minute demand in kW and its load factor."""
    intervals = filter_non_null_kwh(readings).withColumn("ts", period_start("ts"))
    loads = F.array_compact("loads")
    candidates = F.transform(
        "loads", lambda load, slot: _peak_sort_key(load, slot_time(slot))
    )
    monthly_stats = (
        pack(intervals, ACCOUNT_KEYS, loads="sum(kwh)", reported="max(peak_kwh)")
        .groupBy("account_id", year_month(block_day()).alias("year_month"))
        .agg(
            F.max(F.array_max(candidates)).alias("peak"),
            F.sum(F.size(loads)).alias("quarter_hours"),
            F.sum(F.aggregate(loads, F.lit(0.0), lambda acc, load: acc + load)).alias(
                "total"
            ),
            F.max(F.array_max("reported")).alias("max_reported_peak"),
        )
    )
    return monthly_stats.select(
        "account_id",
        "year_month",
        F.col("peak.start").alias("peak_start"),
        (F.col("peak.load") * (HOUR // QUARTER_HOUR)).alias("peak_kw"),
        "quarter_hours",
        share_of(F.col("total") / F.col("quarter_hours"), "peak.load").alias(
            "load_factor"
        ),
        "max_reported_peak",
    )


def compute_coincident_peaks(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each service area's monthly peak 15-minute interval and each account's share of it.

    ``areas`` must be unique on (account_id, service_area). Readings are pre-aggregated into blocks
    before the join, so accounts shared by many meters do not cause skew.
    """
    intervals = filter_non_null_kwh(readings).withColumn("ts", period_start("ts"))
    blocks = materialize(pack(intervals, ACCOUNT_KEYS, kwh="sum(kwh)"))

    def unpack_intervals(df: DataFrame) -> DataFrame:
        return unpack(df).filter("kwh is not null").withColumnRenamed("ts", "start")

    account_areas = broadcast_if_small(materialize(areas))
    peaks = (
        unpack_intervals(blocks.join(account_areas, "account_id"))
        .groupBy("service_area", "start")
        .agg(F.sum("kwh").alias("load"))
        .groupBy("service_area", year_month("start").alias("year_month"))
        .agg(F.max(_peak_sort_key(F.col("load"), F.col("start"))).alias("peak"))
        .select(
            "service_area",
            "year_month",
            "peak.start",
            F.col("peak.load").alias("area_kwh"),
        )
    )
    return (
        look_up(unpack_intervals(blocks), peaks, "start")
        .groupBy(
            "service_area",
            "year_month",
            "account_id",
            F.col("start").alias("peak_start"),
        )
        .agg(F.max("area_kwh").alias("area_kwh"), F.sum("kwh").alias("account_kwh"))
        .join(account_areas, ["service_area", "account_id"], "left_semi")
        .select(
            "service_area",
            "year_month",
            "account_id",
            "peak_start",
            "area_kwh",
            "account_kwh",
        )
        .withColumn("peak_share", share_of("account_kwh", "area_kwh"))
    )


def compute_kwh_quantiles(
    readings: DataFrame, sectors: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of kwh by sector and hour of day.

    Each result is an actual value from its group, with relative rank error up to ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx("kwh", [p / 100 for p in percentiles], accuracy)
    return (
        look_up(filter_non_null_kwh(readings), sectors, "account_id")
        .groupBy("major_sector", F.hour("ts").alias("hour_of_day"))
        .agg(F.count("*").alias("readings"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_kwh": F.get("quantiles", i) for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )
