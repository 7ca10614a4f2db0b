"""US federal holiday calendar, for deployments without a custom holiday list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONDAY, THURSDAY, SATURDAY, SUNDAY = 0, 3, 5, 6

# Holiday name -> (month, earliest day of month, weekday). Weekday is None for fixed-date holidays.
FEDERAL_HOLIDAYS = {
    "New Year's Day": (1, 1, None),
    "Martin Luther King Jr. Day": (1, 15, MONDAY),
    "Washington's Birthday": (2, 15, MONDAY),
    "Memorial Day": (5, 25, MONDAY),
    "Juneteenth": (6, 19, None),
    "Independence Day": (7, 4, None),
    "Labor Day": (9, 1, MONDAY),
    "Columbus Day": (10, 8, MONDAY),
    "Veterans Day": (11, 11, None),
    "Thanksgiving Day": (11, 22, THURSDAY),
    "Christmas Day": (12, 25, None),
}
_JUNETEENTH_FIRST_YEAR = 2021


def generate_federal_holidays(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Return each holiday's day_name and observed date (``holiday``) for an inclusive year range.

    A fixed-date holiday is observed on the preceding Friday if it falls on a Saturday, and on the
    following Monday if it falls on a Sunday.
    """

    def get_observed_date(month: int, day: int, weekday: int | None) -> Column:
        base_date = F.make_date("year", F.lit(month), F.lit(day))
        base_weekday = F.weekday(base_date)
        if weekday is not None:
            return F.date_add(base_date, F.pmod(weekday - base_weekday, F.lit(7)))
        offset = (
            F.when(base_weekday == SATURDAY, -1)
            .when(base_weekday == SUNDAY, 1)
            .otherwise(0)
        )
        return F.date_add(base_date, offset)

    names = F.lit(list(FEDERAL_HOLIDAYS))
    dates = F.array([get_observed_date(*rule) for rule in FEDERAL_HOLIDAYS.values()])
    return (
        spark.range(first_year, last_year + 1, numPartitions=1)
        .toDF("year")
        .select(F.explode(F.map_from_arrays(names, dates)).alias("day_name", "holiday"))
        .filter(
            (F.col("day_name") != "Juneteenth")
            | (F.year("holiday") >= _JUNETEENTH_FIRST_YEAR)
        )
    )
