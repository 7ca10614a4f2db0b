"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gridtally.common.sizing import TASK_ROWS
from gridtally.common.storage import Storage, literal_pattern

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured unless in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='gridtally-')}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder for lazily read results that is deleted on application exit."""
    root = get_scratch_root(spark)
    return Storage(spark).session_folder(root, f"gridtally-{label}")


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a shared folder and deletes it on exit."""
    root = get_scratch_root(spark)
    return Storage(spark).temporary_folder(root, f"gridtally-{label}")


def materialize(
    rows: DataFrame, folder: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, by default in the same session.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning and accurate sizes for join planning. Files hold at most ``TASK_ROWS`` rows.
    """
    spark = spark or rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"
    rows.write.option("maxRecordsPerFile", TASK_ROWS).parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_pattern(path))
