"""Calibration of metered usage to the filings by iterative proportional fitting (raking)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.reconciliation import CELL_KEYS


def rake(cells: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Scale each month's metered cells toward the filed totals by industry and by county.

    ``cells`` is the result of ``compute_variance``; only cells with positive metered and filed kwh
    are used. Each iteration matches the industry totals and then the county totals.

    A metered cell needs a match in the industry and county lookups, so their sizes bound the cells
    per month regardless of the number of accounts. Each month is therefore fitted in a single task,
    which takes one shuffle instead of two per iteration.
    """

    def fit_month(month_pdf: pd.DataFrame) -> pd.DataFrame:
        margins = [
            pd.factorize(month_pdf[name])[0] for name in ("naics", "county_code")
        ]
        targets = [np.bincount(margin, month_pdf["filed_kwh"]) for margin in margins]
        raked = month_pdf["metered_kwh"].to_numpy()
        for _ in range(num_iterations):
            for margin, target in zip(margins, targets, strict=True):
                raked = raked * (target / np.bincount(margin, raked))[margin]
        return month_pdf.assign(raked_kwh=raked)

    positive_cells = cells.where("metered_kwh > 0 and filed_kwh > 0")
    initial = positive_cells.select(
        *CELL_KEYS, "metered_kwh", "filed_kwh", F.col("metered_kwh").alias("raked_kwh")
    )
    return (
        initial.groupBy("year_month")
        .applyInPandas(fit_month, initial.schema)
        .withColumn("expansion_factor", F.col("raked_kwh") / F.col("metered_kwh"))
    )
