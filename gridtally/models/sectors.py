"""Classification of accounts into sectors based on their energy usage."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.functions.values import share_of
from gridtally.models.features import HOURS, hourly_levels, with_workday
from gridtally.operators.readings import ACCOUNT_KEYS, filter_non_null_kwh


def usage_features(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build per-account features: hourly load shape, non-workday load, variability and log mean load.

    Ratios are relative to the account's mean load. Those missing from a short history default to
    one, i.e. the mean.
    """
    hourly = with_workday(
        hourly_levels(filter_non_null_kwh(readings), ACCOUNT_KEYS), calendar
    )
    level = F.abs("level")
    is_workday = F.col("is_workday")

    def mean_where(condition: Column) -> Column:
        return F.avg(F.when(condition, level))

    def normalise(value: Column) -> Column:
        return F.sqrt(F.coalesce(share_of(value, F.avg(level)), F.lit(1.0)))

    def mean_at_hour(hour: int) -> Column:
        matches_hour = F.col("hour") == hour
        return F.coalesce(
            mean_where(matches_hour & is_workday), mean_where(matches_hour)
        )

    features = [
        *(normalise(mean_at_hour(hour)) for hour in HOURS),
        normalise(mean_where(~is_workday)),
        normalise(F.stddev_pop(level)),
        F.log(F.avg(level) + 0.001),
    ]
    return hourly.groupBy("account_id").agg(
        F.array([F.round(feature, 6) for feature in features]).alias("features")
    )


def classify_sectors(
    readings: DataFrame, sectors: DataFrame, calendar: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict every account's sector by logistic regression on ``usage_features``.

    An account's known_sector is its single major_sector in ``sectors``. Accounts without exactly
    one are "unlabelled". Labelled accounts matching ``is_holdout`` are "test" accounts and are
    excluded from training; the rest are "train".
    """
    account_labels = sectors.groupBy("account_id").agg(
        F.when(F.count("*") == 1, F.max("major_sector")).alias("known_sector")
    )
    split = (
        F.when(F.col("known_sector").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    accounts = materialize(
        usage_features(readings, calendar)
        .join(account_labels, "account_id", "left")
        .withColumn("account_role", split)
    ).withColumn("features", array_to_vector(F.col("features")))
    predictions = _predict(accounts, accounts.filter(F.col("account_role") == "train"))
    return predictions.select(
        "account_id", "known_sector", "account_role", "predicted_sector"
    )


def _predict(accounts: DataFrame, train: DataFrame) -> DataFrame:
    labels = sorted(
        sector for (sector,) in train.select("known_sector").distinct().collect()
    )
    label_array = F.lit(labels).cast("array<string>")
    if len(labels) < 2:
        return accounts.withColumn("predicted_sector", F.get(label_array, 0))
    indexed = train.withColumn(
        "label", F.array_position(label_array, F.col("known_sector")) - 1
    )
    model = LogisticRegression(regParam=0.03, maxIter=40, tol=1e-4).fit(indexed)
    sector = F.get(label_array, F.col("prediction").cast("int"))
    return model.transform(accounts).withColumn("predicted_sector", sector)
