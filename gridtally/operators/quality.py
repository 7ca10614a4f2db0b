"""Per-account data quality checks: completeness, conflicting values and stuck meters."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtally.common.joins import look_up
from gridtally.functions.times import SLOTS_PER_DAY, seconds_between, slot_of_day
from gridtally.operators.blocks import pack, unpack, unpack_by_day
from gridtally.operators.gaps import STANDARD_RULE
from gridtally.operators.readings import ACCOUNT_KEYS, filter_non_null_kwh


def compute_daily_completeness(readings: DataFrame) -> DataFrame:
    """Compute the count and fraction of 15-minute slots with non-null kwh per account and day.

    Days with no readings are included if they fall between the account's first and last reading.
    """
    half_day = SLOTS_PER_DAY // 2
    slot = F.when(F.col("kwh").isNotNull(), slot_of_day("ts"))
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("slot") % half_day
    )

    def count_slots(condition: Column) -> Column:
        return F.bit_count(F.bit_or(F.when(condition, slot_bit).otherwise(0)))

    slot_count = count_slots(F.col("slot") < half_day) + count_slots(
        F.col("slot") >= half_day
    )
    next_day = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    daily_counts = (
        readings.withColumn("slot", slot)
        .groupBy("account_id", F.to_date("ts").alias("day"))
        .agg(F.count("*").alias("readings"), slot_count.alias("quarter_hours"))
        .withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn("read_day", F.explode(F.sequence("day", "until")))
    )
    count_cols = [
        F.when(F.col("read_day") == F.col("day"), F.col(name)).otherwise(0).alias(name)
        for name in ("readings", "quarter_hours")
    ]
    return daily_counts.select("account_id", "read_day", *count_cols).withColumn(
        "completeness", F.col("quarter_hours") / SLOTS_PER_DAY
    )


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find the (account_id, ts) keys that have more than one distinct kwh value.

    A cheap min/max comparison finds these keys first, so the expensive distinct counts run only on
    their rows.
    """
    non_null_readings = filter_non_null_kwh(readings)
    kwh_ranges = pack(
        non_null_readings, ACCOUNT_KEYS, min_kwh="min(kwh)", max_kwh="max(kwh)"
    )
    conflicts = unpack(kwh_ranges).filter("min_kwh < max_kwh")
    return (
        look_up(non_null_readings, conflicts, ["ts", "account_id"])
        .groupBy("account_id", "ts")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct(F.col("kwh") + 0.0).alias("distinct_values"),
            F.count_distinct("source_file").alias("source_files"),
            F.min("min_kwh").alias("min_kwh"),
            F.max("max_kwh").alias("max_kwh"),
        )
    )


def detect_flatline_runs(readings: DataFrame, min_length: int = 8) -> DataFrame:
    """Find each account's gap-free runs of at least ``min_length`` timestamps with constant kwh.

    Runs are detected per day, and only each day's first and last run are merged across midnight.
    Most readings differ from both adjacent readings and are filtered out before runs are grouped.
    """

    def extends_run(start_col: str, end_col: str, window: WindowSpec) -> Column:
        is_contiguous = (
            seconds_between(F.lag(end_col).over(window), start_col)
            < STANDARD_RULE.threshold_seconds
        )
        return F.coalesce(
            is_contiguous & (F.col("kwh") == F.lag("kwh").over(window)), F.lit(False)
        )

    day_window = Window.partitionBy("account_id", "read_day").orderBy("ts")
    is_day_boundary = (
        F.lag("ts").over(day_window).isNull() | F.lead("ts").over(day_window).isNull()
    )
    kwh = F.col("kwh")
    is_repeated = (kwh == F.lag(kwh).over(day_window)) | (
        kwh == F.lead(kwh).over(day_window)
    )
    flags = {
        "starts": ~extends_run("ts", "ts", day_window),
        "at_edge": is_day_boundary,
        "repeats": is_repeated,
    }
    blocks = pack(readings, ACCOUNT_KEYS, copies="count(*)", kwh="max(kwh)")
    daily_runs = (
        unpack_by_day(blocks, ACCOUNT_KEYS)
        .filter("copies > 0")
        .withColumns(flags)
        .filter(F.col("at_edge") | F.col("repeats") | F.lit(min_length <= 1))
        .withColumn("piece", F.count_if("starts").over(day_window))
        .groupBy("account_id", "read_day", "piece")
        .agg(
            F.min("ts").alias("run_start"),
            F.max("ts").alias("run_end"),
            F.count("*").alias("run_length"),
            F.max("kwh").alias("kwh"),
            F.max("at_edge").alias("at_edge"),
        )
        .filter(F.col("at_edge") | (F.col("run_length") >= min_length))
        .withColumn("inner_day", F.when(~F.col("at_edge"), F.col("read_day")))
    )
    cross_day_window = Window.partitionBy("account_id", "inner_day").orderBy(
        "run_start"
    )
    is_new_day = F.col("read_day") != F.lag("read_day").over(cross_day_window)
    return (
        daily_runs.withColumn(
            "starts",
            ~(extends_run("run_start", "run_end", cross_day_window) & is_new_day),
        )
        .withColumn("run", F.count_if("starts").over(cross_day_window))
        .groupBy("account_id", "inner_day", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
            F.max("kwh").alias("kwh"),
        )
        .filter((F.col("run_length") >= min_length) & F.col("kwh").isNotNull())
        .drop("inner_day", "run")
    )
