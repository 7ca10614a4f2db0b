"""Compare observed readings with their donors to detect spikes and backtest the estimator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.joins import look_up
from gridtally.functions.times import DAY
from gridtally.functions.values import share_of
from gridtally.operators.blocks import block_day, pack, unpack, join_slot_values
from gridtally.operators.calendar import DONORS, get_lookback_days
from gridtally.operators.readings import FILE_ACCOUNT_KEYS, filter_non_null_kwh


def join_donor_blocks(
    blocks: DataFrame,
    calendar: DataFrame,
    array_cols: Sequence[str],
    num_donors: int = DONORS,
) -> DataFrame:
    """Add each block's day_class, and the ``array_cols`` of its donors as name_1, name_2 ...

    Donor blocks start at the same time of day a few days earlier, so a single window replaces
    one join per donor. Donor days are deduplicated, and missing donors are null. ``num_donors``
    must match the value used to build the calendar.
    """
    lookback_window = (
        Window.partitionBy(F.col("block") % DAY, *FILE_ACCOUNT_KEYS)
        .orderBy("block")
        .rangeBetween(-get_lookback_days(num_donors) * DAY, -1)
    )
    arrays_by_day = F.map_from_entries(F.collect_list("entry").over(lookback_window))
    donor_days = F.array_distinct("donor_days")
    donor_cols = [
        F.try_element_at("by_day", F.get(donor_days, index))[name].alias(
            f"{name}_{index + 1}"
        )
        for name in array_cols
        for index in range(num_donors)
    ]
    return (
        blocks.withColumn("entry", F.struct(block_day(), F.struct(*array_cols)))
        .withColumn("by_day", arrays_by_day)
        .join(F.broadcast(calendar), block_day() == F.col("calendar_date"))
        .select(*blocks.columns, "day_class", *donor_cols)
    )


def _build_donor_stats_blocks(
    readings: DataFrame, calendar: DataFrame, num_donors: int, **extra_aggregates: str
) -> DataFrame:
    """Build blocks with each slot's donor count and mean, plus any ``extra_aggregates``."""

    def sum_over_donors(name: str) -> Column:
        columns = [f"{name}_{rank}" for rank in range(1, num_donors + 1)]
        slots = F.arrays_zip(
            *[F.coalesce(column, F.array()).alias(column) for column in columns]
        )
        return F.transform(
            slots, lambda slot: sum(F.zeroifnull(slot[key]) for key in columns)
        )

    blocks = pack(
        readings,
        FILE_ACCOUNT_KEYS,
        n="count(kwh)",
        total="sum(kwh)",
        **extra_aggregates,
    )
    return (
        join_donor_blocks(blocks, calendar, ["n", "total"], num_donors)
        .withColumn("n_donors", sum_over_donors("n"))
        .withColumn(
            "expected_kwh", F.zip_with(sum_over_donors("total"), "n_donors", share_of)
        )
        .select(
            "block",
            *FILE_ACCOUNT_KEYS,
            *extra_aggregates,
            "day_class",
            "n_donors",
            "expected_kwh",
        )
    )


def detect_spikes(
    readings: DataFrame,
    calendar: DataFrame,
    factor: float = 5.0,
    min_donors: int = 2,
    num_donors: int = DONORS,
) -> DataFrame:
    """Return readings that exceed ``factor`` times their donor mean, where that mean is positive."""
    threshold = F.col("expected_kwh") * factor
    candidates = (
        unpack(
            _build_donor_stats_blocks(
                readings, calendar, num_donors, highest="max(kwh)"
            )
        )
        .filter((F.col("n_donors") >= min_donors) & (F.col("expected_kwh") > 0))
        .filter(F.col("highest") > threshold)
        .select(*FILE_ACCOUNT_KEYS, "ts", "expected_kwh", "n_donors")
    )
    return (
        look_up(filter_non_null_kwh(readings), candidates, ["ts", *FILE_ACCOUNT_KEYS])
        .filter(F.col("kwh") > threshold)
        .select(*FILE_ACCOUNT_KEYS, "ts", "kwh", "expected_kwh", "n_donors")
    )


def backtest(
    readings: DataFrame, calendar: DataFrame, num_donors: int = DONORS
) -> DataFrame:
    """Compute the error of donor estimates against observed readings, by day class and hour."""
    error = F.col("expected_kwh") - F.col("kwh")
    return (
        join_slot_values(
            filter_non_null_kwh(readings),
            "ts",
            _build_donor_stats_blocks(readings, calendar, num_donors),
            FILE_ACCOUNT_KEYS,
        )
        .filter("n_donors > 0")
        .groupBy("day_class", F.hour("ts").alias("hour_of_day"))
        .agg(
            F.count("*").alias("cases"),
            F.avg("kwh").alias("mean_kwh"),
            F.avg("expected_kwh").alias("mean_estimate"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
        )
    )
