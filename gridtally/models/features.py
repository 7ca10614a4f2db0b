"""Features derived from readings and shared by several models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.operators.calendar import WEEKDAY, with_day_class

HOURS = range(24)


def with_workday(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add is_workday based on read_day; weekends and holidays are non-workdays."""
    classified = with_day_class(df, calendar, "read_day")
    return classified.withColumn("is_workday", F.col("day_class") == WEEKDAY)


def hourly_levels(
    readings: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate readings by keys, read_day and hour into mean_kwh and a spike-resistant ``level``.

    The level is a trimmed mean, excluding the minimum and maximum if there are more than two values.
    is_constant is true if the hour has several readings and all are equal. ``extra_aggs`` are
    additional aggregates to compute in the same pass.
    """
    count = F.count("kwh")
    trimmed_mean = (F.sum("kwh") - F.max("kwh") - F.min("kwh")) / (count - 2)
    return readings.groupBy(
        *keys, F.to_date("ts").alias("read_day"), F.hour("ts").alias("hour")
    ).agg(
        F.avg("kwh").alias("mean_kwh"),
        F.when(count > 2, trimmed_mean).otherwise(F.avg("kwh")).alias("level"),
        ((count > 1) & (F.min("kwh") == F.max("kwh"))).alias("is_constant"),
        *extra_aggs,
    )
