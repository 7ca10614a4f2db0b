"""Least-squares weights for the donor days used in an estimate."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.models.regression import solve, summed_products, weighted_sum
from gridtally.operators.blocks import pack, unpack
from gridtally.operators.calendar import DONORS
from gridtally.operators.comparisons import join_donor_blocks
from gridtally.operators.readings import FILE_ACCOUNT_KEYS


def learn_donor_weights(
    readings: DataFrame,
    calendar: DataFrame,
    min_samples: int = 30,
    num_donors: int = DONORS,
) -> DataFrame:
    """Fit least-squares donor weights per day class, with the RMSE of fitted and equal weights.

    A sample is a series' mean kwh at a timestamp whose donor days are distinct and all have a value.
    """
    donor_columns = [f"kwh_{rank}" for rank in range(1, num_donors + 1)]
    means = pack(readings, FILE_ACCOUNT_KEYS, kwh="avg(kwh)")
    samples = unpack(join_donor_blocks(means, calendar, ["kwh"], num_donors)).dropna(
        subset=["kwh", *donor_columns]
    )
    equal_weight_error = F.col("kwh") - weighted_sum(
        donor_columns, [1 / num_donors] * num_donors
    )
    class_stats = samples.groupBy("day_class").agg(
        F.count("*").alias("cases"),
        summed_products([*donor_columns, "kwh"]),
        F.sqrt(F.avg(equal_weight_error * equal_weight_error)),
    )

    fit_columns = [
        *(f"weight_{rank}" for rank in range(1, num_donors + 1)),
        "rms_error",
        "equal_rms_error",
    ]
    schema = pa.schema(
        {"day_class": pa.string(), "cases": pa.int64()}
        | dict.fromkeys(fit_columns, pa.float64())
    )
    fits = []
    for day_class, count, products, equal_weight_rmse in class_stats.filter(
        F.col("cases") >= min_samples
    ).collect():
        weights, squared_error = solve(products, num_donors)
        rmse = min(math.sqrt(squared_error / count), equal_weight_rmse)
        fits.append(
            dict(
                zip(
                    schema.names,
                    (day_class, count, *weights, rmse, equal_weight_rmse),
                    strict=True,
                )
            )
        )
    return readings.sparkSession.createDataFrame(pa.Table.from_pylist(fits, schema))
