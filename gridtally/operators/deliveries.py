"""Data delivery metrics for utilities: per-file quality, feed outages and latency.

A *feed* is the top-level directory that a file is delivered to.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.joins import attach, look_up, enable_exchange_reuse
from gridtally.common.scratch import materialize
from gridtally.functions.codes import feed_of
from gridtally.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    add_seconds,
    period_start,
    second_of_day,
    seconds_between,
)
from gridtally.operators.blocks import block_day, pack, unpack, unpack_by_day
from gridtally.operators.gaps import build_contiguous_spans
from gridtally.operators.readings import FILE_ACCOUNT_KEYS, parse_valid_readings


def build_file_scorecard(raw: DataFrame) -> DataFrame:
    """Count invalid, blank, negative, duplicate, off-grid and out-of-order rows per file."""
    readings = parse_valid_readings(raw)
    blocks = materialize(
        pack(
            readings,
            FILE_ACCOUNT_KEYS,
            copies="count(*)",
            numbers="count(kwh)",
            negative="count_if(kwh < 0)",
            first_arrival="min(received_at)",
            last_arrival="max(received_at)",
        )
    )
    copies = F.col("copies")
    is_off_grid = second_of_day("ts") % QUARTER_HOUR != 0
    valid_row_stats = (
        unpack(blocks)
        .filter(copies > 0)
        .groupBy("source_file")
        .agg(
            F.sum(copies).alias("valid_rows"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum(copies - F.col("numbers")).alias("no_kwh_rows"),
            F.sum("negative").alias("negative_rows"),
            F.sum(copies - 1).alias("surplus_rows"),
            F.sum(F.when(is_off_grid, copies)).alias("off_grid_rows"),
        )
    )
    return (
        raw.groupBy("source_file")
        .agg(F.count("*").alias("total_rows"))
        .join(valid_row_stats, "source_file", "left")
        .join(_count_out_of_order(readings, blocks), "source_file", "left")
        .fillna(0)
        .withColumn("valid_rows", F.col("total_rows") - F.col("valid_rows"))
        .withColumnRenamed("valid_rows", "invalid_rows")
    )


def _count_out_of_order(readings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count readings per file that arrived after their deadline, the first arrival of a later ts.

    A timestamp's first and last arrival determine its count unless more duplicates arrived between
    them; only those few timestamps are joined back to the readings.
    """

    def get_min_later_arrival(order_col: str, *partition_cols: str) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.min("first_arrival").over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    series_day_keys = [*FILE_ACCOUNT_KEYS, "read_day"]
    dated_blocks = blocks.withColumn("read_day", block_day())
    daily_deadlines = (
        dated_blocks.groupBy(series_day_keys)
        .agg(F.min(F.array_min("first_arrival")).alias("first_arrival"))
        .select(
            *series_day_keys,
            get_min_later_arrival("read_day", *FILE_ACCOUNT_KEYS).alias(
                "from_later_days"
            ),
        )
    )
    late_slots = materialize(
        unpack_by_day(
            dated_blocks.join(daily_deadlines, series_day_keys), FILE_ACCOUNT_KEYS
        )
        .filter("copies > 0")
        .withColumn(
            "deadline",
            F.least(get_min_later_arrival("ts", *series_day_keys), "from_later_days"),
        )
        .filter("last_arrival > deadline")
        .select("ts", *FILE_ACCOUNT_KEYS, "copies", "first_arrival", "deadline")
    )

    copies = F.col("copies")
    known_late_count = F.when(F.col("first_arrival") > F.col("deadline"), copies).when(
        copies == 2, 1
    )
    unresolved_readings = look_up(
        readings,
        late_slots.filter(known_late_count.isNull()),
        ["ts", *FILE_ACCOUNT_KEYS],
    )
    return (
        late_slots.select("source_file", known_late_count.alias("rows"))
        .union(
            unresolved_readings.filter("received_at > deadline").select(
                "source_file", F.lit(1)
            )
        )
        .groupBy("source_file")
        .agg(F.sum("rows").alias("out_of_order_rows"))
    )


def detect_feed_outages(
    readings: DataFrame, min_silent: int = 2, min_percent: int = 80
) -> DataFrame:
    """Return the periods in which most of a feed's accounts were simultaneously not reporting.

    An account is expected from the 15-minute interval of its first reading to that of its last.
    Counts only change when an account starts or stops reporting, so they are computed as running
    sums over those events, without generating a row per missing interval.
    """
    account_keys = ("feed", "account_id")
    intervals = readings.select(
        feed_of("source_file").alias("feed"),
        "account_id",
        period_start("ts").alias("ts"),
    )
    account_window = Window.partitionBy(*account_keys).orderBy("span_start")
    spans = build_contiguous_spans(intervals, account_keys).withColumns(
        {
            "is_first": F.lag("span_start").over(account_window).isNull().cast("int"),
            "is_last": F.lead("span_start").over(account_window).isNull().cast("int"),
        }
    )
    start_event = F.col("span_start"), F.lit(1), F.col("is_first")
    stop_event = (
        add_seconds("span_end", F.lit(QUARTER_HOUR)),
        F.lit(-1),
        -F.col("is_last"),
    )
    count_deltas = (
        spans.select(
            "feed",
            F.stack(F.lit(2), *start_event, *stop_event).alias(
                "at", "present", "expected"
            ),
        )
        .groupBy("feed", "at")
        .agg(F.sum("present").alias("present"), F.sum("expected").alias("expected"))
    )

    feed_window = Window.partitionBy("feed").orderBy("at")
    periods = count_deltas.select(
        "feed",
        "at",
        F.lead("at").over(feed_window).alias("until"),
        F.sum("expected").over(feed_window).alias("accounts"),
        F.sum(F.col("expected") - F.col("present")).over(feed_window).alias("silent"),
    )
    silent_count = F.col("silent")
    is_down = (silent_count >= min_silent) & (
        silent_count * 100 >= F.col("accounts") * min_percent
    )
    interval_count = (seconds_between("at", "until") / QUARTER_HOUR).cast("long")
    return (
        periods.withColumn("outage", F.count_if(~is_down).over(feed_window))
        .filter(is_down)
        .groupBy("feed", "outage")
        .agg(
            F.min("at").alias("outage_start"),
            F.max("until").alias("outage_end"),
            F.max(silent_count).alias("max_silent"),
            F.sum(silent_count * interval_count).alias("lost_readings"),
        )
        .drop("outage")
    )


def compute_delivery_latency(
    readings: DataFrame, late_seconds: int = 2 * DAY
) -> DataFrame:
    """Compute the first-arrival latency of readings per feed and day, with exact percentiles.

    Delays are bucketed by hour, then counted by the second only in buckets containing a percentile.
    """
    percentiles = {"median": 50, "p95": 95}
    with_feed = readings.withColumn("feed", feed_of("source_file"))
    packed = enable_exchange_reuse(
        pack(with_feed, ["feed", "account_id"], arrival="min(received_at)")
    )
    # Wrap the key in a struct to make the join null-safe on feed.
    join_key = F.struct("feed", block_day().alias("read_day")).alias("feed_day")
    blocks = packed.select(join_key, "block", "arrival")
    delay = F.col("delay")
    hour_bucket = F.floor(F.col("delay") / HOUR)
    count = F.col("count")

    def compute_delays(arrival_blocks: DataFrame) -> DataFrame:
        arrivals = unpack(arrival_blocks).filter("arrival is not null")
        return arrivals.withColumn("delay", seconds_between("ts", "arrival"))

    day_window = Window.partitionBy("feed_day")
    delay_histogram = (
        compute_delays(blocks)
        .groupBy("feed_day", hour_bucket.alias("hour"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(delay > late_seconds).alias("late"),
            F.max(delay).alias("longest"),
        )
        .withColumn("position", F.sum(count).over(day_window.orderBy("hour")))
        .withColumn("total", F.sum(count).over(day_window))
    )

    def find_percentile_bucket(name: str) -> Column:
        """Return the hour bucket containing a percentile, and the delay count in earlier buckets."""
        reaches_percentile = (
            F.col("position") * 100 >= F.col("total") * percentiles[name]
        )
        preceding_count = (F.col("position") - count).alias("before")
        return F.min(
            F.when(reaches_percentile, F.struct("hour", preceding_count))
        ).alias(name)

    def compute_percentile(name: str) -> Column:
        cumulative_count = F.col(f"{name}.before") + F.col("in_hour")
        reaches_percentile = (
            cumulative_count * 100 >= F.col("readings") * percentiles[name]
        )
        is_in_bucket = hour_bucket == F.col(f"{name}.hour")
        return F.min(F.when(is_in_bucket & reaches_percentile, delay)).alias(
            f"{name}_seconds"
        )

    daily_stats = delay_histogram.groupBy("feed_day").agg(
        F.sum(count).alias("readings"),
        F.sum("late").alias("late_readings"),
        F.max("longest").alias("max_seconds"),
        *map(find_percentile_bucket, percentiles),
    )
    bucket_window = Window.partitionBy("feed_day", hour_bucket).orderBy(delay)
    metric_cols = (
        "readings",
        "late_readings",
        "median_seconds",
        "p95_seconds",
        "max_seconds",
    )
    return (
        compute_delays(attach(blocks, daily_stats, "feed_day"))
        .filter(hour_bucket.isin(*(F.col(f"{name}.hour") for name in percentiles)))
        .groupBy(*daily_stats.columns, "delay")
        .count()
        .withColumn("in_hour", F.sum(count).over(bucket_window))
        .groupBy(daily_stats.columns)
        .agg(*map(compute_percentile, percentiles))
        .select("feed_day.*", *metric_cols)
    )
