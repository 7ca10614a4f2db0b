"""Model-based imputation of missing readings, as an alternative to the three-day rule.

The rule averages three noisy readings and ignores the day of the gap. The model starts from the
series' mean load at that hour over all comparable days, and scales it by the usage ratio over the
rest of that day. A single set of weights, trained on all series, blends these predictors.

A second blend disaggregates the hourly estimate into quarter-hours. It uses the typical slope
within the hour and, for short gaps, the remaining readings in that hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.common.sizing import sized_for, estimate_scan_partitions
from gridtally.functions.values import share_of
from gridtally.models.features import hourly_levels, with_workday
from gridtally.models.regression import fit_blend
from gridtally.operators.blocks import pack, unpack
from gridtally.operators.estimates import estimate_at
from gridtally.operators.readings import FILE_ACCOUNT_KEYS

_HOURLY_PREDICTORS = ("by_day", "by_neighbours", "usual")
_QUARTER_PREDICTORS = ("hourly", "sloped", "by_own_hour")
# Training masks the whole period containing each hour. Periods start at 02:00, 06:00, 10:00 ...
_PERIOD_HOURS = 4
_FIRST_PERIOD_HOUR = 2
# Cap on the ratio of a day's actual load to its usual load.
_MAX_USAGE_RATIO = 3.0


def impute_with_model(
    slots: DataFrame, readings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add a non-null learned_kwh to ``slots``, using a model trained only on ``readings``."""
    targets = slots.select(
        *FILE_ACCOUNT_KEYS, "ts", F.lit(None).cast("double").alias("kwh")
    )
    day = F.to_date("ts")
    hour = F.hour("ts")
    quarter = F.floor(F.minute("ts") / 15)
    is_masked = quarter == _masked_quarter(day, hour)
    observed = readings.select(*targets.columns, F.lit(False).alias("is_wanted"))
    levels = hourly_levels(
        observed.union(targets.withColumn("is_wanted", F.lit(True))),
        FILE_ACCOUNT_KEYS,
        F.count("kwh").alias("seen"),
        F.avg(F.when(is_masked, F.col("kwh"))).alias("probe"),
        F.avg(F.when(~is_masked, F.col("kwh"))).alias("beside_probe"),
        F.max("is_wanted").alias("is_wanted"),
    )
    # All windows fall within a series, whose size is bounded by the calendar, so one shuffle suffices.
    partitioned = levels.repartition(
        estimate_scan_partitions(readings), *FILE_ACCOUNT_KEYS
    )
    with sized_for(readings):
        features = materialize(
            _with_hourly_predictors(with_workday(partitioned, calendar))
        )
    features = features.withColumn(
        "hourly",
        fit_blend(features.dropna(subset="level"), _HOURLY_PREDICTORS, "level"),
    )

    quarter_samples = features.dropna(subset="probe").withColumns(
        _quarter_predictors(
            _masked_quarter(F.col("read_day"), F.col("hour")),
            "beside_probe",
            F.col("seen") - 1,
        )
    )
    prediction = fit_blend(quarter_samples, _QUARTER_PREDICTORS, "probe")
    return (
        slots.select(F.struct("*").alias("slot"), *FILE_ACCOUNT_KEYS, "ts")
        .withColumns({"read_day": day, "hour": hour})
        .join(features.filter("is_wanted"), [*FILE_ACCOUNT_KEYS, "read_day", "hour"])
        .withColumns(_quarter_predictors(quarter, "level", F.col("seen")))
        .select("slot.*", prediction.alias("learned_kwh"))
    )


def evaluate_on_holdout(
    readings: DataFrame, calendar: DataFrame, is_holdout: Column
) -> DataFrame:
    """Hold out rows matching ``is_holdout`` and return their actual, rule-based and model kwh."""
    points = unpack(
        materialize(pack(readings, FILE_ACCOUNT_KEYS, kwh="avg(kwh)"))
    ).filter("kwh is not null")
    holdout = points.filter(is_holdout).select(
        *FILE_ACCOUNT_KEYS, "ts", F.col("kwh").alias("actual_kwh")
    )
    train = points.filter(~is_holdout)
    estimates = estimate_at(holdout, train, calendar, share_scan=False)
    rule_estimates = estimates.withColumnRenamed("kwh", "donor_kwh")
    return impute_with_model(
        materialize(rule_estimates.drop("day_class", "n_donors")), train, calendar
    )


def _masked_quarter(day: Column, hour: Column) -> Column:
    """Return the quarter-hour to mask during training, rotating through all four."""
    return (F.dayofyear(day) + hour) % 4


def _quarter_predictors(
    quarter: Column, level_column: str, num_observed: Column
) -> dict[str, Column]:
    """Build a quarter-hour's predictors from the level and count of the hour's other readings."""
    hourly_estimate = F.col("hourly")
    residual = F.zeroifnull(F.col(level_column) - hourly_estimate)
    return {
        "sloped": hourly_estimate + F.col("slope") * (quarter - 1.5) / 4,
        "by_own_hour": hourly_estimate
        + residual * F.least(num_observed / 3, F.lit(1.0)),
    }


def _with_hourly_predictors(hourly: DataFrame) -> DataFrame:
    """Add each hour's predictors, excluding its own level to avoid target leakage."""

    def leave_one_out_mean(*columns: str) -> Column:
        window = Window.partitionBy(*FILE_ACCOUNT_KEYS, *columns)
        other_count = F.count("level").over(window) - F.col("level").isNotNull().cast(
            "int"
        )
        return share_of(
            F.sum("level").over(window) - F.zeroifnull("level"), other_count
        )

    period = F.floor((F.col("hour") - _FIRST_PERIOD_HOUR) / _PERIOD_HOURS)
    period_window = Window.partitionBy(*FILE_ACCOUNT_KEYS, "read_day").orderBy("period")

    def sum_neighbours(value: Column, num_periods: int) -> Column:
        """Sum ``value`` over ``num_periods`` periods on each side, excluding the current period."""
        total = F.sum(F.zeroifnull(value))
        preceding = period_window.rangeBetween(-num_periods, -1)
        following = period_window.rangeBetween(1, num_periods)
        return F.zeroifnull(total.over(preceding)) + F.zeroifnull(total.over(following))

    level, usual = F.col("level"), F.col("usual")
    is_comparable = level.isNotNull() & usual.isNotNull()
    periods_per_day = 24 // _PERIOD_HOURS

    def usage_ratio(num_periods: int) -> Column:
        actual, expected = (
            sum_neighbours(F.when(is_comparable, value), num_periods)
            for value in (level, usual)
        )
        ratio = F.coalesce(share_of(actual, expected), F.lit(1.0))
        return F.least(F.greatest(ratio, F.lit(0.0)), F.lit(_MAX_USAGE_RATIO))

    rest_of_day_mean = share_of(
        sum_neighbours(level, periods_per_day),
        sum_neighbours(level.isNotNull().cast("int"), periods_per_day),
    )
    baseline = F.coalesce(usual, rest_of_day_mean, F.lit(0.0))
    hour_window = Window.partitionBy(*FILE_ACCOUNT_KEYS, "read_day").orderBy("hour")
    prev_usual, next_usual = (
        F.max(usual).over(hour_window.rangeBetween(offset, offset))
        for offset in (-1, 1)
    )
    return hourly.withColumns(
        {
            "usual": F.coalesce(
                leave_one_out_mean("hour", "is_workday"), leave_one_out_mean("hour")
            ),
            "period": period,
        }
    ).select(
        *FILE_ACCOUNT_KEYS,
        "read_day",
        "hour",
        level,
        "seen",
        "probe",
        "beside_probe",
        "is_wanted",
        F.zeroifnull((next_usual - prev_usual) / 2).alias("slope"),
        (baseline * usage_ratio(periods_per_day)).alias("by_day"),
        (baseline * usage_ratio(1)).alias("by_neighbours"),
        baseline.alias("usual"),
    )
