"""Quarantine table for rows rejected by a job."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.sources.stored import StoredTable


class Quarantine:
    """Table of rejected rows, partitioned by batch so that reloading a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = StoredTable(
            spark, path, f"{schema}, delivery string", F.sha1("delivery")
        )

    def put(self, rejected: DataFrame, batch_id: str) -> None:
        """Overwrite the batch's partition with the given rejected rows."""
        tagged = rejected.withColumn("delivery", F.lit(batch_id))
        self._table.replace(tagged, [hashlib.sha1(batch_id.encode()).hexdigest()])

    def read(self) -> DataFrame:
        """Return all rejected rows, with the batch ID in the ``delivery`` column."""
        return self._table.read()
