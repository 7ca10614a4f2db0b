import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridtally.operators.calendar import FIRST_DAY, LAST_DAY, build_donor_calendar
from tests.support import make_calendar, make_df

NEARBY_HOLIDAYS = "12/20/17 12/25/17"
TYPICAL_HOLIDAYS = "12/25/16 01/02/17 11/10/17 11/23/17 12/25/17 01/01/18"
CONSECUTIVE_HOLIDAYS = "11/23/17 11/24/17"


def days(text: str) -> list[date]:
    return [datetime.strptime(day, "%m/%d/%y").date() for day in text.split()]


@pytest.mark.parametrize(
    ("holidays", "day", "day_class", "donors"),
    [
        (NEARBY_HOLIDAYS, "12/25/17", "holiday", "12/24/17 12/23/17 12/20/17"),
        (TYPICAL_HOLIDAYS, "12/14/17", "weekday", "12/13/17 12/12/17 12/11/17"),
        (TYPICAL_HOLIDAYS, "12/18/17", "weekday", "12/15/17 12/14/17 12/13/17"),
        (TYPICAL_HOLIDAYS, "12/26/17", "weekday", "12/22/17 12/21/17 12/20/17"),
        (TYPICAL_HOLIDAYS, "12/27/17", "weekday", "12/26/17 12/22/17 12/21/17"),
        (TYPICAL_HOLIDAYS, "12/16/17", "weekend", "12/10/17 12/09/17 12/03/17"),
        (TYPICAL_HOLIDAYS, "12/17/17", "weekend", "12/16/17 12/10/17 12/09/17"),
        (TYPICAL_HOLIDAYS, "11/23/17", "holiday", "11/19/17 11/18/17 11/12/17"),
        (TYPICAL_HOLIDAYS, "12/25/17", "holiday", "12/24/17 12/23/17 12/17/17"),
        (TYPICAL_HOLIDAYS, "01/01/18", "holiday", "12/31/17 12/30/17 12/25/17"),
        (TYPICAL_HOLIDAYS, "12/25/16", "holiday", "12/24/16 12/18/16 12/17/16"),
        (TYPICAL_HOLIDAYS, "01/02/17", "holiday", "01/01/17 12/31/16 12/25/16"),
        (CONSECUTIVE_HOLIDAYS, "11/24/17", "holiday", "11/23/17 11/23/17 11/23/17"),
        (CONSECUTIVE_HOLIDAYS, "11/27/17", "weekday", "11/23/17 11/22/17 11/21/17"),
    ],
)
def test_day_class_and_donor_days_match_worked_examples(
    spark, holidays, day, day_class, donors
):
    calendar_df = make_calendar(spark, *days(holidays))
    (row,) = calendar_df.filter(F.col("calendar_date") == days(day)[0]).collect()
    assert (row.day_class, row.donor_days) == (day_class, days(donors))


def get_expected_donor_days(day: date, holidays: set[date], count: int) -> list[date]:
    prior_days = [day - timedelta(offset) for offset in range(1, 60)]
    weekend_days = [prior_day for prior_day in prior_days if prior_day.weekday() >= 5][
        :count
    ]
    if day in holidays:
        return [
            min((h for h in holidays if w < h < day), default=w) for w in weekend_days
        ]
    if day.weekday() >= 5:
        return weekend_days
    weekdays = (prior_day for prior_day in prior_days if prior_day.weekday() < 5)
    donor_days = (
        next(weekdays) if prior_day in holidays else prior_day for prior_day in weekdays
    )
    return [next(donor_days) for _ in range(count)]


@pytest.mark.parametrize("count", [1, 2, 3, 6])
def test_donor_days_match_reference_implementation_with_dense_holidays(spark, count):
    dates = [FIRST_DAY + timedelta(offset) for offset in range(-30, 336)]
    holidays = set(random.Random(count).sample(dates, 150))
    holidays_df = make_df(
        spark, "holiday date", [(day,) for day in [*holidays, *holidays]]
    )
    rows = (
        build_donor_calendar(holidays_df, count)
        .filter(F.col("calendar_date") <= dates[-1])
        .collect()
    )
    assert {row.calendar_date: row.donor_days for row in rows} == {
        day: get_expected_donor_days(day, holidays, count) for day in dates[30:]
    }


def test_calendar_covers_all_valid_reading_dates(spark):
    date_range_df = make_calendar(spark).agg(
        F.min("calendar_date"), F.max("calendar_date"), F.count("*")
    )
    assert date_range_df.first() == (FIRST_DAY, LAST_DAY, 36525)
