"""Estimate partition counts so that each task can sort or aggregate its rows in memory.

Spark sizes partitions by compressed bytes. Readings compress so well that a default-sized
partition holds tens of millions of rows and spills to disk on every sort.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridtally.common.settings import preferring

TASK_ROWS = 1_000_000
# Approximate size of one reading in Parquet.
_STORED_ROW_BYTES = 4
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return the number of partitions needed for a row count, with at least one per core."""
    return max(-(-rows // TASK_ROWS), spark.sparkContext.defaultParallelism)


def estimate_scan_partitions(readings: DataFrame) -> int:
    """Like ``estimate_partitions``, but use source sizes to avoid an expensive row count."""
    sources = readings._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    known_bytes = sum(size for size in sizes if size < _UNKNOWN_BYTES)
    return estimate_partitions(readings.sparkSession, known_bytes // _STORED_ROW_BYTES)


@contextmanager
def sized_for(readings: DataFrame) -> Iterator[None]:
    """Temporarily set scan and shuffle partition counts based on ``estimate_scan_partitions``."""
    spark = readings.sparkSession
    scan_partitions = estimate_scan_partitions(readings)
    shuffle_partitions = max(
        scan_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with (
        preferring(spark, "spark.sql.files.minPartitionNum", scan_partitions),
        preferring(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            shuffle_partitions,
        ),
    ):
        yield
