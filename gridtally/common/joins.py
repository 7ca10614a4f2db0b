"""Join helpers for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize

BROADCAST_BYTES = 16 * 1024 * 1024


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, derived from its input file sizes."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small; larger tables use a shuffle join."""
    return (
        F.broadcast(table) if estimate_size_bytes(table) <= BROADCAST_BYTES else table
    )


def attach(
    rows: DataFrame,
    summary: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join an aggregate to rows whose join key may be skewed.

    By default Spark reuses the aggregate's partitioning, which prevents it from splitting a hot
    key. The rebalance hint adds a stage boundary, so AQE can measure ``summary`` and broadcast it
    if it is small, or otherwise split the skewed partitions of ``rows`` across tasks.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def look_up(rows: DataFrame, table: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join like ``attach``, but avoid shuffling a large ``rows`` input where possible.

    ``table`` is materialized eagerly, so its size is known before ``rows`` is scanned. A small
    table is broadcast, avoiding the shuffle; with a large one, hot keys are split.
    """
    return rows.join(broadcast_if_small(materialize(table)), on)


def enable_exchange_reuse(aggregate_df: DataFrame) -> DataFrame:
    """Wrap an aggregate so that several branches of a plan can share it without recomputation.

    Spark reuses an exchange only if it is identical in every branch. The generator acts as an
    optimization barrier against per-branch predicate pushdown and column pruning.
    """
    return aggregate_df.select(F.inline(F.array(F.struct("*"))))
