"""Window functions for groups that are too large to sort in one task.

The caller splits each group into *bands* (range buckets) using an expression that is non-decreasing
in the sort order. Bands are sorted independently, and one summary row per band carries state from
the preceding bands. For each group, a task processes at most one band or one row per band. Null
keys form their own group.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.joins import attach


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``position``, the inclusive running sum of ``weight``, and the group's ``total``."""
    banded_df = df.withColumns({"_band": band, "_weight": weight})
    group_window = Window.partitionBy(*keys)
    summary_df = (
        banded_df.groupBy(*keys, "_band")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size"),
        )
        .withColumn("total", F.sum("_size").over(group_window))
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (F.col("_before") + F.sum("_weight").over(running_window)).alias(
        "position"
    )
    return _join_bands(banded_df, summary_df, keys).select(
        *df.columns, position, "total"
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], band: Column, order_col: str
) -> DataFrame:
    """Add ``previous``, the preceding row in the group as a struct, or null for the first row.

    ``order_col`` must be unique within each group.
    """
    row_struct = F.struct(
        order_col, *[name for name in df.columns if name not in (*keys, order_col)]
    )
    banded_df = df.withColumn("_band", band)
    summary_df = (
        banded_df.groupBy(*keys, "_band")
        .agg(F.max(row_struct).alias("_last"))
        .withColumn(
            "_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_band"))
        )
    )
    previous_in_band = F.lag(row_struct).over(
        Window.partitionBy(*keys, "_band").orderBy(order_col)
    )
    previous = F.coalesce(previous_in_band, "_before").alias("previous")
    return _join_bands(banded_df, summary_df, keys).select(*df.columns, previous)


def _join_bands(
    banded_df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_keys = [*keys, "_band"]
    keyed_df = summary_df.withColumn("_of", F.struct(*join_keys)).drop(*join_keys)
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"_of.{key}")) for key in join_keys)
    )
    return attach(banded_df, keyed_df, join_condition)
