"""Detection of days on which an account's load deviates from its baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.functions.values import share_of
from gridtally.models.features import hourly_levels, with_workday
from gridtally.operators.readings import ACCOUNT_KEYS

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the spread, so that a very regular account is not flagged for minor deviations.
_MIN_SPREAD = 0.03
# Hours of zero or constant load at which a meter is considered dead or stuck.
_FAULT_HOURS = 2


def score_days(
    readings: DataFrame,
    calendar: DataFrame,
    min_score: float = 5.0,
    full_history_days: int = 5,
) -> DataFrame:
    """Compute an anomaly score and rank for each account and day, to prioritise inspections.

    The baseline is the account's median load per hour, computed separately for workdays and
    non-workdays. With fewer than ``full_history_days`` such days, it is shrunk toward the pooled
    load shape of all accounts, scaled to the account's level. A day's departure is its absolute
    error against the baseline, as a fraction of the greater of actual and baseline load. Only hours
    with readings count, so a gap is not an anomaly.

    score is the robust z-score of the departure among the account's own days or, for a short
    history, among all days with the same history length. Unusually flat hours are scored
    separately, with two of them reaching ``min_score``. At or above that score is_abnormal is true
    and the symptom is dead, stuck, low, high or reshaped. A day with no kwh values has a null score
    and the symptom unscorable.
    """
    hourly = materialize(with_workday(hourly_levels(readings, ACCOUNT_KEYS), calendar))
    daily = materialize(
        _aggregate_daily_residuals(_with_baseline(hourly, full_history_days))
    )

    # Scale down partial days, which have higher variance than full days.
    deviation_score = F.col("deviations") * F.sqrt(F.col("hours_read") / 24)
    flatline_score = F.nullif("still_hours", F.lit(0)) * min_score / _FAULT_HOURS
    score = F.col("score")
    actual = F.col("actual_kwh")
    baseline = F.col("normal_kwh")
    symptom = (
        F.when(score.isNull(), "unscorable")
        .when(score < min_score, None)
        .when(F.col("dead_hours") >= _FAULT_HOURS, "dead")
        .when(F.col("still_hours") >= _FAULT_HOURS, "stuck")
        .when(actual < 0.8 * baseline, "low")
        .when(actual > 1.25 * baseline, "high")
        .otherwise("reshaped")
    )
    rank_window = Window.partitionBy("account_id").orderBy(
        F.round(score, 6).desc(), "read_day"
    )
    return (
        _with_robust_z_scores(daily, full_history_days)
        .withColumn("score", F.greatest(deviation_score, flatline_score))
        .select(
            *daily.drop("record", "dead_hours").columns,
            score,
            F.coalesce(score >= min_score, F.lit(False)).alias("is_abnormal"),
            symptom.alias("symptom"),
            F.row_number().over(rank_window).alias("account_rank"),
        )
    )


def _with_baseline(hourly: DataFrame, full_history_days: int) -> DataFrame:
    """Add each hour's baseline load, its days of history, and a flag for unusually flat readings."""
    load = F.col("mean_kwh")
    hour_window = Window.partitionBy("account_id", "is_workday", "hour")
    scaled = hourly.withColumn(
        "scale", F.avg("level").over(Window.partitionBy("account_id"))
    )
    shape = F.avg(share_of("level", "scale")).alias("shape")
    pooled_shapes = scaled.groupBy("is_workday", "hour").agg(shape)

    history_days = F.least(F.count(load).over(hour_window), F.lit(full_history_days))
    account_weight = F.coalesce(
        share_of(history_days - 1, F.lit(full_history_days - 1)), F.lit(1)
    )
    pooled = F.col("scale") * F.coalesce("shape", F.lit(1))
    baseline = (
        account_weight * F.percentile(load, 0.5).over(hour_window)
        + (1 - account_weight) * pooled
    )
    other_days = F.count(load).over(hour_window) - 1
    other_constant_days = F.count_if("is_constant").over(hour_window) - 1
    return scaled.join(F.broadcast(pooled_shapes), ["is_workday", "hour"]).withColumns(
        {
            "record": F.when(load.isNotNull(), history_days),
            "normal": F.when(load.isNotNull(), baseline),
            "is_still": F.col("is_constant") & (2 * other_constant_days <= other_days),
        }
    )


def _aggregate_daily_residuals(hourly: DataFrame) -> DataFrame:
    load = F.col("mean_kwh")
    baseline = F.col("normal")
    abs_error = F.sum(F.abs(load - baseline))
    magnitude = F.sum(F.greatest(F.abs(load), F.abs(baseline)))
    return hourly.groupBy("account_id", "read_day", "day_class").agg(
        F.count(load).alias("hours_read"),
        (F.sum(load) * 4).alias("actual_kwh"),
        (F.sum(baseline) * 4).alias("normal_kwh"),
        F.coalesce(share_of(abs_error, magnitude), abs_error).alias("departure"),
        F.count_if("is_still").alias("still_hours"),
        F.count_if(F.col("is_still") & (load == 0)).alias("dead_hours"),
        F.round(F.avg("record")).alias("record"),
    )


def _with_robust_z_scores(daily: DataFrame, full_history_days: int) -> DataFrame:
    """Add ``deviations``, the robust z-score of each day's departure."""
    account_window = Window.partitionBy("account_id")
    departure = F.col("departure")
    has_full_history = F.col("record") == full_history_days
    quartiles = F.percentile_approx(departure, [0.25, 0.5, 0.75])
    short_history_stats = (
        daily.filter(~has_full_history)
        .groupBy("record")
        .agg(
            quartiles[1].alias("typical"),
            ((quartiles[2] - quartiles[0]) / 2).alias("scatter"),
        )
    )

    def account_median(value: Column) -> Column:
        return F.percentile(F.when(has_full_history, value), 0.5).over(account_window)

    spread = F.coalesce("scatter", account_median(F.abs("excess"))) * _MAD_TO_SIGMA
    return (
        daily.join(F.broadcast(short_history_stats), "record", "left")
        .withColumn(
            "excess", departure - F.coalesce("typical", account_median(departure))
        )
        .withColumn(
            "deviations", F.col("excess") / F.greatest(spread, F.lit(_MIN_SPREAD))
        )
    )
