"""Spark configuration scoped to a single step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def preferring(spark: SparkSession, setting: str, value: int | bool) -> Iterator[None]:
    """Set a Spark config value within a ``with`` block, unless it is already set explicitly.

    The session is shared across threads, so use this only for settings that cannot affect results.
    """
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
