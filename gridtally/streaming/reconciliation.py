"""Incremental reconciliation of readings and filings that arrive independently."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.joins import broadcast_if_small
from gridtally.common.scratch import materialize
from gridtally.operators.filings import filed_amounts
from gridtally.operators.reconciliation import CELL_KEYS, get_cell_totals
from gridtally.operators.usage import parse_usage_rows, monthly_usage
from gridtally.sources.stored import BatchId, StoredTable
from gridtally.streaming.job import StreamJob

_USAGE_SCHEMA = "sum_kwh double, sum_extrapolated_value double"
_CELL_SCHEMA = "year_month string, naics string, county_code string"


def union_usage_and_filings(curated: DataFrame, *filings: DataFrame) -> DataFrame:
    """Union usage and filed amounts into one stream. Each source advances independently."""
    streams = [parse_usage_rows(curated), *map(filed_amounts, filings)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


class LiveReconciliation(StreamJob):
    """Maintains each account's monthly usage joined to the matching filed total.

    The input stream comes from ``union_usage_and_filings``. Either side can be arbitrarily late,
    which would require unbounded state in a stream-stream join. Instead, both sides are stored as
    sums, and the months that a batch affects on either side are joined again.
    """

    def __init__(self, spark: SparkSession, folder: str, enriched_customers: DataFrame):
        super().__init__(spark, folder)
        month = F.col("year_month")
        account_lookup = enriched_customers.select(
            "account_id",
            F.col("naics_cis").alias("naics"),
            F.col("fips_county").alias("county_code"),
        )
        self._places = materialize(account_lookup.dropna().distinct())
        self.usage = StoredTable(
            spark,
            f"{folder}/usage",
            f"account_id string, year_month string, {_USAGE_SCHEMA}",
            month,
        )
        self.filed = StoredTable(
            spark, f"{folder}/filed", f"{_CELL_SCHEMA}, sum_qfer_kwh double", month
        )
        self.table = StoredTable(
            spark,
            f"{folder}/reconciliation",
            f"account_id string, {_CELL_SCHEMA}, {_USAGE_SCHEMA}, sum_qfer_kwh double",
            month,
        )

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        usage = monthly_usage(batch_df.filter("read_day is not null"))
        # A filing period that is not four digits can never match a usage month.
        cell_totals = get_cell_totals(
            batch_df.filter(F.col("q_yearmonth").rlike(r"\A\d{4}\z"))
        )
        filed_totals = cell_totals.withColumnRenamed("qfer_kwh", "sum_qfer_kwh")
        affected_months = {
            *self.usage.merge(usage, self._add_up_usage, batch_id),
            *self.filed.merge(filed_totals, self._add_up_filed, batch_id),
        }
        enriched_usage = self.usage.read(affected_months).join(
            broadcast_if_small(self._places), "account_id"
        )
        matched = enriched_usage.join(
            broadcast_if_small(self.filed.read(affected_months)), list(CELL_KEYS)
        )
        self.table.replace(matched, affected_months, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _add_up_usage(usage: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum(name).alias(name) for name in ("sum_kwh", "sum_extrapolated_value")
        ]
        return usage.groupBy("account_id", "year_month").agg(*agg_exprs)

    @staticmethod
    def _add_up_filed(filed_totals: DataFrame) -> DataFrame:
        return filed_totals.groupBy(*CELL_KEYS).agg(
            F.sum("sum_qfer_kwh").alias("sum_qfer_kwh")
        )
