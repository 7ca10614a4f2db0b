"""Daily and monthly aggregations of total and estimated usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.functions.codes import estimated_kwh, is_estimate
from gridtally.functions.times import parse_date, year_month
from gridtally.functions.values import prevent_filter_pushdown, is_filled, to_number
from gridtally.operators.readings import ACCOUNT_KEYS, drop_header_lines


def parse_usage_rows(curated: DataFrame) -> DataFrame:
    """Parse curated string rows into account_id, read_day, kwh and status.

    Rows without an account ID or a valid date are dropped. Usage does not depend on the time of
    day, so rows with an invalid time are kept.
    """
    read_day = prevent_filter_pushdown(parse_date("read_date")).alias("read_day")
    return (
        curated.filter(is_filled("account_id"))
        .select("account_id", read_day, to_number("kwh").alias("kwh"), "status")
        .filter("read_day is not null")
    )


def monthly_usage(
    usage: DataFrame,
    date_col: str = "read_day",
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Aggregate total kWh, estimated kWh and reading count per account_id, year_month and ``by``.

    sum_extrapolated_value is null, not 0, for a month without estimates. ``copies`` names an
    optional weight column holding the number of readings each row represents.
    """
    monthly = usage.groupBy(
        "account_id", F.trunc(date_col, "month").alias("year_month"), *by
    ).agg(
        F.sum("kwh").alias("sum_kwh"),
        F.sum(estimated_kwh("status", "kwh")).alias("sum_extrapolated_value"),
        (F.sum(copies) if copies else F.count("*")).alias("readings"),
    )
    return monthly.withColumn("year_month", year_month("year_month"))


def split_usage(curated: DataFrame, scratch_folder: str) -> tuple[DataFrame, DataFrame]:
    """Return (monthly usage, rejected rows) from a single scan of the curated string rows.

    Data rows without an account ID or a valid date are rejected as is, with a reason column added.
    """
    reason = F.when(~is_filled("account_id"), "no_account").when(
        F.isnull("read_day"), "bad_date"
    )
    rejected = F.when(
        reason.isNotNull(), F.struct(*curated.columns, reason.alias("reason"))
    )
    parsed = (
        drop_header_lines(curated, keep_undated=True)
        .withColumn("read_day", parse_date("read_date"))
        .select("account_id", "read_day", "status", "kwh", rejected.alias("rejected"))
        .withColumn("kwh", to_number("kwh"))
    )
    monthly = materialize(monthly_usage(parsed, by=["rejected"]), scratch_folder)
    copy_index = F.explode(F.sequence(F.lit(1), "readings"))
    return (
        monthly.filter("rejected is null").drop("rejected"),
        monthly.filter("rejected is not null")
        .select("rejected", copy_index)
        .select("rejected.*"),
    )


def compute_daily_usage(
    readings: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS
) -> DataFrame:
    """Aggregate row counts by status, total kWh and estimated kWh per ``keys`` and read_day."""
    return readings.groupBy(*keys, F.to_date("ts").alias("read_day")).agg(
        F.count_if(~is_estimate("status")).alias("observed_rows"),
        F.count_if(is_estimate("status")).alias("estimated_rows"),
        F.sum("kwh").alias("sum_kwh"),
        F.sum(estimated_kwh("status", "kwh")).alias("estimated_kwh"),
    )


def compute_rolling_usage(readings: DataFrame) -> DataFrame:
    """Compute each account's daily usage, trailing 7-day mean and month-to-date total.

    Dates without readings are excluded from the mean rather than treated as 0.
    """
    epoch_day = F.unix_date("read_day")
    week_window = (
        Window.partitionBy("account_id").orderBy(epoch_day).rangeBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("account_id", F.trunc("read_day", "month")).orderBy(
        "read_day"
    )
    return (
        compute_daily_usage(readings)
        .select(
            "account_id", "read_day", F.col("sum_kwh").alias("day_kwh"), "estimated_kwh"
        )
        .withColumn("week_mean_kwh", F.avg("day_kwh").over(week_window))
        .withColumn("month_to_date_kwh", F.sum("day_kwh").over(mtd_window))
    )
