"""Stored tables built incrementally from customer extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.values import is_filled
from gridtally.operators.customers import current_rows, build_customer_versions
from gridtally.plans.quarantine import Quarantine
from gridtally.sources.stored import KEY_BUCKETS, StoredTable

_EXTRACT_SCHEMA = "account_id string, service_address string, naics string, feed string, extract_date date"


def list_extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        day for (day,) in extracts.select("extract_date").distinct().collect()
    )


class CustomerMaster:
    """SCD Type 1 table with one row per account. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = KEY_BUCKETS):
        schema = f"{_EXTRACT_SCHEMA}, first_extract_date date"
        self.table = StoredTable.by_key(
            spark, f"{folder}/master", schema, "account_id", buckets
        )
        self.quarantine = Quarantine(spark, f"{folder}/quarantine", _EXTRACT_SCHEMA)

    def merge(self, extract: DataFrame, batch_id: str) -> None:
        """Upsert the extract, quarantining rows with no account ID. Accounts are never deleted."""
        self.quarantine.put(extract.filter(~is_filled("account_id")), batch_id)
        valid = extract.filter(is_filled("account_id"))
        self.table.merge(
            valid.withColumn("first_extract_date", F.col("extract_date")), current_rows
        )


class CustomerHistory:
    """SCD Type 2 history of each account's address and industry code, with validity periods.

    Merges are idempotent and order-independent. Each extract's account snapshots are stored
    alongside the history, because a late-arriving extract can open a version that an already
    loaded extract closes.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = KEY_BUCKETS):
        schema = (
            "account_id string, version_no int, service_address string, naics string,"
            " valid_from date, valid_to date"
        )
        snapshot_schema = (
            "account_id string, service_address string, naics string, extract_date date"
        )
        self.table = StoredTable.by_key(
            spark, f"{folder}/history", schema, "account_id", buckets
        )
        self._listed = StoredTable.by_key(
            spark, f"{folder}/listed", snapshot_schema, "account_id", buckets
        )

    def merge(self, extracts: DataFrame) -> None:
        """Open a new version for each change in the extracts and close the previous version."""
        buckets = self._listed.merge(
            extracts.filter(is_filled("account_id")), DataFrame.distinct
        )
        self.table.replace(build_customer_versions(self._listed.read(buckets)))
