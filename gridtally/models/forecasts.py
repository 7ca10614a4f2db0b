"""Day-ahead forecasts per account and month-ahead forecasts per filing series."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.functions.times import SLOTS_PER_DAY
from gridtally.functions.values import share_of
from gridtally.models.features import with_workday
from gridtally.models.regression import fit_blend
from gridtally.operators.filings import filter_valid_lines
from gridtally.operators.readings import filter_non_null_kwh

_PREDICTORS = ("typical", "at_recent_pace", "at_last_pace", "naive_kwh")
_TYPICAL_DAYS = 15
_RECENT_DAYS = 5
# Cap on the ratio of a day's actual usage to its typical usage.
_MAX_USAGE_RATIO = 2.0

_BASE_YEAR = 2020
_TERMS = ("t", "sine", "cosine")


def forecast_days(
    readings: DataFrame, calendar: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return day-ahead forecasts per account from ``cutoff_date`` on, with a previous-day baseline.

    Daily usage is the mean kwh times 96, so a partial day is not mistaken for low usage. The
    forecast blends the median of recent comparable days with the actual-to-median ratios of the
    last few days. Predictors use only earlier days, and the blend is trained only on days before
    the cutoff.
    """
    daily_usage = (
        filter_non_null_kwh(readings)
        .groupBy("account_id", F.to_date("ts").alias("read_day"))
        .agg((F.avg("kwh") * SLOTS_PER_DAY).alias("actual_kwh"))
    )
    features = materialize(
        _with_predictors(with_workday(daily_usage, calendar)).filter(
            "naive_kwh is not null"
        )
    )
    forecast = fit_blend(
        features.filter(F.col("read_day") < cutoff_date), _PREDICTORS, "actual_kwh"
    )
    return features.filter(F.col("read_day") >= cutoff_date).select(
        "account_id",
        "read_day",
        "actual_kwh",
        "naive_kwh",
        forecast.alias("forecast_kwh"),
    )


def _with_predictors(daily_usage: DataFrame) -> DataFrame:
    account_window = Window.partitionBy("account_id").orderBy(F.unix_date("read_day"))
    day_type_window = Window.partitionBy("account_id", "is_workday").orderBy("read_day")
    comparable_usage = F.collect_list("actual_kwh").over(
        day_type_window.rowsBetween(-_TYPICAL_DAYS, -1)
    )
    ratio = F.coalesce(share_of("actual_kwh", "median"), F.lit(1.0))
    clipped_ratio = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(_MAX_USAGE_RATIO))

    def scale_by_recent_usage(lookback_days: int) -> Column:
        return F.col("typical") * F.avg("pace").over(
            account_window.rowsBetween(-lookback_days, -1)
        )

    return (
        daily_usage.withColumn(
            "naive_kwh", F.max("actual_kwh").over(account_window.rangeBetween(-1, -1))
        )
        .withColumn("earlier", F.sort_array(comparable_usage))
        .withColumn("median", _median_of_sorted(F.col("earlier")))
        .withColumns(
            {"typical": F.coalesce("median", "naive_kwh"), "pace": clipped_ratio}
        )
        .withColumns(
            {
                "at_recent_pace": scale_by_recent_usage(_RECENT_DAYS),
                "at_last_pace": scale_by_recent_usage(1),
            }
        )
        .select("account_id", "read_day", "actual_kwh", *_PREDICTORS)
    )


def _median_of_sorted(values: Column) -> Column:
    low, high = (
        F.get(values, F.shiftright(F.size(values) - offset, 1)) for offset in (1, 0)
    )
    return (low + high) / 2


def forecast_filings(filings: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit level, trend and annual seasonality per industry and county, and forecast the next month.

    A series needs ``min_months`` filed months covering at least three months of the year; missing
    months are not treated as zeros. Each series is solved in closed form from its covariances, in
    one shuffle.
    """
    series_keys = ("naics", "county_code")
    series_window = Window.partitionBy(*series_keys)
    t = (F.col("filing_year") - _BASE_YEAR) * 12 + F.col("filing_month")
    monthly_totals = (
        filter_valid_lines(filings.dropna(subset=list(series_keys)))
        .groupBy(*series_keys, t.alias("t"))
        .agg(F.sum("kwh").alias("total"))
        .withColumns(_terms_at(F.col("t")))
    )
    moments = monthly_totals.select(
        "*",
        *[
            F.avg(name).over(series_window).alias(f"mean_{name}")
            for name in (*_TERMS, "total")
        ],
        *[
            F.array(
                [F.covar_pop(name, term).over(series_window) for term in _TERMS]
            ).alias(f"cov_{name}")
            for name in (*_TERMS, "total")
        ],
    )
    cov_matrix = [F.col(f"cov_{term}") for term in _TERMS]
    slopes = {
        f"slope_{term}": F.try_divide(
            _determinant(
                [*cov_matrix[:index], F.col("cov_total"), *cov_matrix[index + 1 :]]
            ),
            _determinant(cov_matrix),
        )
        for index, term in enumerate(_TERMS)
    }

    def predict(month_index: Column) -> Column:
        return F.col("mean_total") + sum(
            F.col(f"slope_{term}") * (value - F.col(f"mean_{term}"))
            for term, value in _terms_at(month_index).items()
        )

    forecast_month = F.add_months(F.lit(date(_BASE_YEAR, 1, 1)), F.max("t"))
    return (
        moments.withColumns(slopes)
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("filed_months"),
            F.max("slope_t").alias("trend_kwh"),
            forecast_month.alias("forecast_month"),
            F.max_by(predict(F.col("t") + 1), "t").alias("forecast_kwh"),
            F.sqrt(F.avg((F.col("total") - predict(F.col("t"))) ** 2)).alias(
                "rms_error"
            ),
            F.size(F.collect_set(F.pmod("t", F.lit(12)))).alias("months_of_year"),
        )
        .filter((F.col("filed_months") >= min_months) & (F.col("months_of_year") >= 3))
        .drop("months_of_year")
    )


def _terms_at(t: Column) -> dict[str, Column]:
    angle = F.pmod(t, F.lit(12)) * (2 * math.pi / 12)
    return {"t": t, "sine": F.sin(angle), "cosine": F.cos(angle)}


def _determinant(rows: list[Column]) -> Column:
    a, b, c = rows
    cyclic_permutations = ((0, 1, 2), (1, 2, 0), (2, 0, 1))
    return sum(a[i] * (b[j] * c[k] - b[k] * c[j]) for i, j, k in cyclic_permutations)
