"""Streaming jobs that aggregate energy usage over fixed time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.joins import broadcast_if_small
from gridtally.common.scratch import temporary_folder, materialize
from gridtally.functions.times import HOUR, add_seconds, period_start, year_month
from gridtally.operators.blocks import pack, merge_blocks, unpack
from gridtally.operators.customers import get_account_groups
from gridtally.operators.readings import (
    ACCOUNT_KEYS,
    filter_non_null_kwh,
    parse_valid_readings,
)
from gridtally.plans.reading_tables import READING
from gridtally.sources.stored import BatchId, StoredTable
from gridtally.streaming.job import StreamJob


class HourlyUsage(StreamJob):
    """Maintains hourly usage per account, routing late-arriving readings to the ``late`` table.

    Lateness is determined per reading from its received_at. With a watermark, one future-dated
    reading could cause all others to be dropped. The lateness threshold also bounds the daily
    partitions that a batch rewrites.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowed_lateness_hours: int = 168
    ):
        super().__init__(spark, folder)
        hourly_schema = (
            "account_id string, hour_start timestamp_ntz, readings bigint, sum_kwh double,"
            " max_peak_kwh double"
        )
        late_schema = f"source_file string, {READING}, received_at timestamp_ntz"
        self._allowed_seconds = allowed_lateness_hours * HOUR
        self.table = StoredTable(
            spark, f"{folder}/hours", hourly_schema, F.to_date("hour_start")
        )
        self.late = StoredTable(spark, f"{folder}/late", late_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > add_seconds("ts", F.lit(self._allowed_seconds))
        return parse_valid_readings(stream).withColumn(
            "too_late", F.coalesce(is_late, F.lit(False))
        )

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        on_time_usage = batch_df.filter(~F.col("too_late")).select(
            "account_id",
            period_start("ts", HOUR).alias("hour_start"),
            F.lit(1).alias("readings"),
            F.col("kwh").alias("sum_kwh"),
            F.col("peak_kwh").alias("max_peak_kwh"),
        )
        self.late.append(batch_df.filter("too_late"), batch_id)
        self.table.merge(on_time_usage, self._add_up, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _add_up(hourly_usage: DataFrame) -> DataFrame:
        return hourly_usage.groupBy("account_id", "hour_start").agg(
            F.sum("readings").alias("readings"),
            F.sum("sum_kwh").alias("sum_kwh"),
            F.max("max_peak_kwh").alias("max_peak_kwh"),
        )


class CountyLoad(StreamJob):
    """Maintains 15-minute load per county, using a customer snapshot taken at job creation.

    Each batch is pre-aggregated into blocks before the customer join, so an account with a large
    share of the rows does not skew the join. County totals are also aggregated as blocks.
    """

    def __init__(self, spark: SparkSession, folder: str, enriched_customers: DataFrame):
        super().__init__(spark, folder)
        schema = (
            "county string, slot_start timestamp_ntz, readings bigint, sum_kwh double,"
            " max_kwh double"
        )
        self._counties = materialize(get_account_groups(enriched_customers, "county"))
        self.table = StoredTable(
            spark, f"{folder}/curve", schema, year_month("slot_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        slot_start = period_start("ts").alias("ts")
        return filter_non_null_kwh(parse_valid_readings(stream)).select(
            "account_id", slot_start, "kwh"
        )

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        agg_exprs = {
            "readings": "count(*)",
            "sum_kwh": "sum(kwh)",
            "max_kwh": "max(kwh)",
        }
        blocks = pack(batch_df, ACCOUNT_KEYS, **agg_exprs)
        with_county = blocks.join(broadcast_if_small(self._counties), "account_id")
        slots = unpack(
            merge_blocks(
                with_county, ["county"], readings="sum", sum_kwh="sum", max_kwh="max"
            )
        )
        county_load = slots.filter("readings > 0").withColumnRenamed("ts", "slot_start")
        with temporary_folder(self.spark, "curve") as temp_dir:
            self.table.merge(materialize(county_load, temp_dir), self._add_up, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _add_up(county_load: DataFrame) -> DataFrame:
        return county_load.groupBy("county", "slot_start").agg(
            F.sum("readings").alias("readings"),
            F.sum("sum_kwh").alias("sum_kwh"),
            F.max("max_kwh").alias("max_kwh"),
        )
