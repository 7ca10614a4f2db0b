"""Temporary storage for operators that materialize many intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.common.scratch import temporary_folder, materialize

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a shared folder that is deleted on exit.

    Once a result is materialized, its shuffle files are not needed, even after executor loss. Eager
    shuffle cleanup is therefore enabled within the block, rather than waiting for garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with temporary_folder(spark, label) as folder:
            yield partial(materialize, folder=folder)
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
