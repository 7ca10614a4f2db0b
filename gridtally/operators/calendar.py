"""Classify dates and select the earlier comparable ("donor") days used to estimate them.

Donors depend only on the date, so they are computed once per supported date rather than once per
reading. The supported range is the 36,525 days from 2000 to 2099, which bounds the size of every
calendar broadcast.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.times import parse_holiday
from gridtally.functions.values import ColumnOrName

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2099, 12, 31)
DONORS = 3

HOLIDAY = "holiday"
WEEKEND = "weekend"
WEEKDAY = "weekday"


def parse_holiday_dates(raw_holidays: DataFrame) -> DataFrame:
    """Parse holiday_date strings into a ``holiday`` date column, dropping unparseable values."""
    return raw_holidays.select(parse_holiday("holiday_date").alias("holiday")).dropna()


def get_lookback_days(num_donors: int = DONORS) -> int:
    """Return the lookback window, in days, that covers all donor days of a date."""
    return 7 * (num_donors // 2 + 1)


def build_donor_calendar(holidays: DataFrame, num_donors: int = DONORS) -> DataFrame:
    """Return one row per calendar_date with its day_class and donor_days, most recent first.

    * A weekday uses the preceding weekdays. Each step back skips at most one holiday.
    * A weekend day uses the preceding Saturdays and Sundays, including holidays.
    * A holiday does the same, but if other holidays fall between it and one of those days,
      the earliest such holiday replaces that day. Its donors may therefore contain duplicates.
    """
    if num_donors < 1:
        raise ValueError("an estimate needs at least one donor day")
    lookback_days = get_lookback_days(num_donors)
    day = F.col("calendar_date")
    recent_holidays = F.col("recent_holidays")
    prior_days = F.reverse(
        F.sequence(F.date_sub(day, lookback_days), F.date_sub(day, 1))
    )
    weekend_donors = F.slice(F.filter(prior_days, _is_weekend), 1, num_donors)

    def substitute_holiday(weekend_day: Column) -> Column:
        holidays_between = F.filter(
            recent_holidays, lambda holiday: (holiday > weekend_day) & (holiday < day)
        )
        return F.coalesce(F.array_min(holidays_between), weekend_day)

    def append_weekday_donor(acc: Column, _: Column) -> Column:
        candidate = _previous_weekday(F.element_at(acc, -1))
        should_skip = F.array_contains(recent_holidays, candidate)
        return F.array_append(
            acc, F.when(should_skip, _previous_weekday(candidate)).otherwise(candidate)
        )

    weekday_donors = F.slice(
        F.aggregate(
            F.array_repeat(day, num_donors), F.array(day), append_weekday_donor
        ),
        2,
        num_donors,
    )
    is_holiday = F.array_contains(recent_holidays, day)
    return _days_with_recent_holidays(holidays, lookback_days).select(
        day,
        F.when(is_holiday, HOLIDAY)
        .when(_is_weekend(day), WEEKEND)
        .otherwise(WEEKDAY)
        .alias("day_class"),
        F.when(is_holiday, F.transform(weekend_donors, substitute_holiday))
        .when(_is_weekend(day), weekend_donors)
        .otherwise(weekday_donors)
        .alias("donor_days"),
    )


def get_calendar_for_readings(
    readings: DataFrame, calendar: DataFrame, num_donors: int = DONORS
) -> DataFrame:
    """Return the calendar for the date range of the readings, with one column per donor."""
    date_range = readings.agg(
        F.sequence(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).alias("days")
    )
    days = date_range.select(F.explode("days").alias("calendar_date"))
    donor_cols = [
        F.get("donor_days", rank).alias(f"donor_{rank + 1}")
        for rank in range(num_donors)
    ]
    return calendar.join(F.broadcast(days), "calendar_date").select(
        "calendar_date", "day_class", *donor_cols
    )


def with_day_class(
    df: DataFrame, calendar: DataFrame, day: ColumnOrName = "ts"
) -> DataFrame:
    """Add the day_class of a date or timestamp column."""
    day_classes = F.broadcast(calendar.select("calendar_date", "day_class"))
    return df.join(day_classes, F.to_date(day) == F.col("calendar_date")).drop(
        "calendar_date"
    )


def _is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def _previous_weekday(weekday: Column) -> Column:
    return F.date_sub(weekday, F.when(F.weekday(weekday) == 0, 3).otherwise(1))


def _days_with_recent_holidays(holidays: DataFrame, lookback_days: int) -> DataFrame:
    """Return each calendar_date with the holidays on or up to ``lookback_days`` before it, or null."""
    holiday = F.col("holiday")
    days_after = F.explode(F.sequence(holiday, F.date_add(holiday, lookback_days)))
    recent_holidays = (
        holidays.filter(holiday.between(FIRST_DAY - timedelta(lookback_days), LAST_DAY))
        .select(holiday, days_after.alias("calendar_date"))
        .groupBy("calendar_date")
        .agg(F.collect_set(holiday).alias("recent_holidays"))
    )
    days = holidays.sparkSession.range(
        (LAST_DAY - FIRST_DAY).days + 1, numPartitions=4
    ).select(
        F.date_add(F.lit(FIRST_DAY), F.col("id").cast("int")).alias("calendar_date")
    )
    return days.join(F.broadcast(recent_holidays), "calendar_date", "left")
