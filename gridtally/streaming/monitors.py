"""Streaming data quality monitors for open gaps, silent meters and curation runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.scratch import temporary_folder, materialize
from gridtally.functions.times import HOUR, seconds_between
from gridtally.operators.audit import dated_entries
from gridtally.operators.gaps import (
    STANDARD_RULE,
    GapRule,
    find_gaps_between_spans,
    merge_spans,
    build_contiguous_spans,
    with_next_start,
)
from gridtally.operators.readings import ACCOUNT_KEYS, parse_valid_readings
from gridtally.sources.stored import KEY_BUCKETS, BatchId, StoredTable
from gridtally.streaming.job import StreamJob

_ACCOUNT_MONTH_KEYS = (*ACCOUNT_KEYS, "month")


def _with_month(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("month", F.trunc(timestamp_col, "month"))


class OpenGaps(StreamJob):
    """Tracks open gaps per account; a late-arriving reading can close, shorten or split a gap.

    The table has one row per contiguous span of readings and the gap after it, so its size scales
    with the number of gaps rather than readings. Months are stored separately, so a batch rewrites
    only the months it contains. Gaps between months are derived from their last and first spans.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: GapRule = STANDARD_RULE,
        num_buckets: int = KEY_BUCKETS,
    ):
        super().__init__(spark, folder)
        schema = (
            "account_id string, span_start timestamp_ntz, span_end timestamp_ntz,"
            " next_start timestamp_ntz"
        )
        self._rule = rule
        self.table = StoredTable.by_key(
            spark,
            f"{folder}/gaps",
            schema,
            "account_id",
            num_buckets,
            month_of="span_start",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_valid_readings(stream).select("account_id", "ts")

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        spans = build_contiguous_spans(
            _with_month(batch_df, "ts"), _ACCOUNT_MONTH_KEYS, self._rule
        )
        with temporary_folder(self.spark, "spans") as temp_dir:
            updates = materialize(spans, temp_dir).withColumn("next_start", F.lit(None))
            self.table.merge(updates, self._join_up, batch_id)

    def read(self) -> DataFrame:
        spans = self.table.read()
        monthly_bounds = (
            _with_month(spans, "span_start")
            .groupBy(*_ACCOUNT_MONTH_KEYS)
            .agg(
                F.min("span_start").alias("span_start"),
                F.max("span_end").alias("span_end"),
            )
        )
        all_spans = spans.unionByName(
            with_next_start(monthly_bounds, ACCOUNT_KEYS).drop("month")
        )
        return find_gaps_between_spans(all_spans, ACCOUNT_KEYS, self._rule).drop(
            "gap_seconds"
        )

    def _join_up(self, spans: DataFrame) -> DataFrame:
        merged = merge_spans(
            _with_month(spans, "span_start"), _ACCOUNT_MONTH_KEYS, self._rule
        )
        return with_next_start(merged, _ACCOUNT_MONTH_KEYS)


class SilentAccounts(StreamJob):
    """Lists accounts whose last reading lags the latest overall by at least ``threshold_hours``.

    Gap detection misses these accounts, because a gap must end with a reading. Readings timestamped
    after their received_at are ignored, since one of them could make every other account look
    silent. Spark's state store holds one timestamp per account.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, threshold_hours: int = 24):
        super().__init__(spark, folder)
        schema = "account_id string, last_ts timestamp_ntz, silent_seconds bigint"
        self._silent_seconds = threshold_hours * HOUR
        self.table = StoredTable(spark, f"{folder}/silent", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_readings = parse_valid_readings(stream).filter("ts <= received_at")
        return valid_readings.groupBy("account_id").agg(F.max("ts").alias("last_ts"))

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        max_event_time = batch_df.agg(F.max("last_ts")).scalar()
        with_lag = batch_df.withColumn(
            "silent_seconds", seconds_between("last_ts", max_event_time)
        )
        self.table.overwrite(
            with_lag.filter(F.col("silent_seconds") >= self._silent_seconds)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class AuditStatus(StreamJob):
    """Tracks the audit log entry count and the latest entry for each source file."""

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = KEY_BUCKETS
    ):
        super().__init__(spark, folder)
        schema = (
            "source_file string, log_entries bigint, first_run timestamp_ntz,"
            " last_run timestamp_ntz, file_size string, rows_read string"
        )
        self.table = StoredTable.by_key(
            spark, f"{folder}/status", schema, "source_file", num_buckets
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return dated_entries(stream).select(
            "source_file",
            F.lit(1).alias("log_entries"),
            F.col("run_at").alias("first_run"),
            F.col("run_at").alias("last_run"),
            "file_size",
            "rows_read",
        )

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.merge(batch_df, self._combine, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _combine(entries: DataFrame) -> DataFrame:
        return (
            entries.groupBy("source_file")
            .agg(
                F.sum("log_entries").alias("log_entries"),
                F.min("first_run").alias("first_run"),
                F.max(F.struct("last_run", "rows_read", "file_size")).alias("latest"),
            )
            .select("source_file", "log_entries", "first_run", "latest.*")
        )
