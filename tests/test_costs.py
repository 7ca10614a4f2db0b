"""Performance tests for shuffle volume and per-file overhead. All readings are synthetic."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from unittest import mock

from pyspark.sql import functions as F

from gridtally.common import sizing
from gridtally.common.storage import Storage
from gridtally.models.gap_model import impute_with_model
from gridtally.operators.blocks import SLOTS_PER_BLOCK, pack, unpack_by_day
from gridtally.operators.deliveries import compute_delivery_latency
from gridtally.operators.estimates import estimate_raw_gaps
from gridtally.operators.quality import detect_flatline_runs
from gridtally.operators.readings import (
    ACCOUNT_KEYS,
    FILE_ACCOUNT_KEYS,
    format_readings,
    with_timestamp,
)
from gridtally.sources.delimited import read_without_headers
from gridtally.sources.publish import write_files
from gridtally.sources.stored import BatchId, StoredTable
from gridtally.streaming.load import CountyLoad, HourlyUsage
from gridtally.streaming.monitors import OpenGaps
from tests.support import to_multiset, make_calendar, read_lines, write_lines

ROW_COUNT = 3840


@contextmanager
def spending(spark) -> Iterator[SimpleNamespace]:
    """Yield Spark metrics, populated on exit: rows read, rows shuffled and max tasks per stage."""
    sc = spark.sparkContext
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Long sessions soon evict skipped stages from the status store. They did no work, so omit them.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [*map(store.lastStageAttempt, stage_ids)]
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.grouping = [
        stage
        for stage in stages
        if stage.inputRecords() and stage.shuffleWriteRecords()
    ]
    metrics.tasks = max(stage.numTasks() for stage in stages)


def readings(spark):
    """Return four days of readings for ten accounts. Adjacent readings differ in kWh and delay."""
    return spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "'north/f' as source_file",
        "string(id div 384) as account_id",
        "timestampadd(MINUTE, id % 384 * 15, timestamp_ntz'2024-01-01') as ts",
        "double(id % 11) as kwh",
        "1d as peak_kwh",
        "timestampadd(SECOND, id div 384, timestamp_ntz'2024-01-05') as received_at",
    )


def make_raw_readings(spark):
    string_casts = {name: F.col(name).cast("string") for name in ("kwh", "peak_kwh")}
    return format_readings(readings(spark)).withColumns(string_casts)


def test_write_files_avoids_per_file_listing(spark, tmp_path, monkeypatch):
    listed_files, original_match = [], Storage.match

    def spy_match(storage, pattern):
        listed_files.extend(matches := original_match(storage, pattern))
        return matches

    monkeypatch.setattr(Storage, "match", spy_match)
    ids_df = spark.range(100, 400, numPartitions=3)
    lines_df = ids_df.selectExpr("string(id % 50) as name", "concat('é', id) as line")
    write_files(lines_df, {str(name): "z" for name in range(50)}, f"{tmp_path}/")
    for name in range(50):
        expected = [f"é{number}" for number in range(100 + name, 400, 50)]
        assert read_lines(tmp_path / str(name)) == ["z", *expected]
    assert not listed_files


def test_compaction_merges_single_batch_files_without_shuffle(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", F.col("id") % 2)
    table.append(spark.range(60, numPartitions=3), BatchId("first"), gather=False)
    assert table.footprint() == (6, 60)
    with spending(spark) as metrics:
        table.compact()
    table.remove_superseded()
    assert (table.footprint(), metrics.shuffled) == ((2, 60), 0)
    assert to_multiset(table.read(["1"])) == to_multiset(spark.range(1, 60, 2))


def test_unpack_partition_count_scales_with_input_size(spark, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism + 8
    monkeypatch.setattr(sizing, "TASK_ROWS", ROW_COUNT // num_tasks)
    slots_df = unpack_by_day(
        pack(readings(spark), ACCOUNT_KEYS, kwh="max(kwh)"), ACCOUNT_KEYS
    )
    assert slots_df.rdd.getNumPartitions() >= num_tasks


def test_single_readings_are_flatline_runs_when_min_length_is_one(spark):
    assert detect_flatline_runs(readings(spark), min_length=1).count() == ROW_COUNT


def test_listing_explicit_paths_uses_few_tasks(spark, tmp_path):
    num_files = 40 + 4 * spark.sparkContext.defaultParallelism
    paths = [write_lines(tmp_path / f"{n}.csv", "id", str(n)) for n in range(num_files)]
    with spending(spark) as metrics:
        assert read_without_headers(spark, paths).count() == num_files
    assert metrics.tasks < num_files / 2


def test_gap_model_shuffles_each_hour_twice(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    readings_df = readings(spark)
    calendar_df = make_calendar(spark).localCheckpoint()
    is_held_out = F.expr("ts = timestamp_ntz'2024-01-03 12:00:00'")
    with spending(spark) as metrics:
        slots_df = readings_df.filter(is_held_out).select(*FILE_ACCOUNT_KEYS, "ts")
        assert (
            len(
                impute_with_model(
                    slots_df, readings_df.filter(~is_held_out), calendar_df
                ).collect()
            )
            == 10
        )
    assert metrics.shuffled < 2.2 * ROW_COUNT / 4


def test_latency_avoids_shuffling_one_row_per_delay(spark):
    with spending(spark) as metrics:
        daily_rows = compute_delivery_latency(readings(spark)).collect()
    assert len(daily_rows) == 4 and metrics.shuffled < ROW_COUNT / 2
    for row in daily_rows:
        base_delay = (5 - row.read_day.day) * 86_400
        delays = sorted(
            base_delay - 900 * slot + account
            for slot in range(96)
            for account in range(10)
        )
        assert row[-3:] == (delays[479], delays[911], delays[-1])


def test_stream_removes_shuffle_files_of_completed_batch(spark, tmp_path):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[str]:
        return {
            path
            for path in disk_manager.getAllFiles().mkString("\n").split("\n")
            if "/shuffle_" in path
        }

    make_raw_readings(spark).write.parquet(f"{tmp_path}/inbox")
    job = HourlyUsage(spark, f"{tmp_path}/job")
    files_before = list_shuffle_files()
    job.run(
        spark.readStream.schema(make_raw_readings(spark).schema).parquet(
            f"{tmp_path}/inbox"
        )
    )
    assert list_shuffle_files() <= files_before
    assert to_multiset(job.read().select("readings")) == {(4,): ROW_COUNT // 4}


def test_open_gaps_aggregates_batch_into_spans_once(spark, tmp_path):
    job = OpenGaps(spark, str(tmp_path))
    with spending(spark) as metrics:
        job.update(
            job.prepare(make_raw_readings(spark).filter("read_time != '12:00:00'")),
            BatchId("first"),
        )
    assert to_multiset(job.read().select("missing_slots")) == {(1,): 40}
    assert metrics.read < 1.5 * ROW_COUNT


def test_write_files_batches_lines_before_shuffle(spark, tmp_path):
    ids_df = spark.range(ROW_COUNT, numPartitions=2)
    lines_df = ids_df.selectExpr(
        "string(id % 5) as name", "string(nullif(id, 0)) as line"
    )
    with spending(spark) as metrics:
        write_files(lines_df, {str(name): "z" for name in range(5)}, f"{tmp_path}/")
    for name in range(5):
        expected = sorted(str(number or "") for number in range(name, ROW_COUNT, 5))
        assert read_lines(tmp_path / str(name)) == ["z", *expected]
    assert metrics.shuffled < ROW_COUNT / 100


def spy_on_hadoop_calls():
    return mock.patch.object(
        Storage, "_locate", autospec=True, side_effect=Storage._locate
    )


def test_estimation_with_precomputed_timestamps_shuffles_each_block_once(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df = make_raw_readings(spark).filter(
        "read_date != '01/04/24' or read_time != '12:00:00'"
    )
    timestamped_df = with_timestamp(raw_df).localCheckpoint()
    calendar_df = make_calendar(spark).localCheckpoint()
    with spending(spark) as metrics:
        estimates = to_multiset(estimate_raw_gaps(timestamped_df, calendar_df))
    assert len(estimates) == 10 and estimates == to_multiset(
        estimate_raw_gaps(raw_df, calendar_df)
    )
    assert metrics.shuffled < 2 * ROW_COUNT / SLOTS_PER_BLOCK


def test_county_load_aggregates_batch_once_in_blocks(spark, tmp_path):
    customers_df = spark.range(10).selectExpr(
        "string(id) as account_id", "string(id % 5) as county"
    )
    job = CountyLoad(spark, str(tmp_path), customers_df)
    with spending(spark) as metrics:
        job.update(job.prepare(make_raw_readings(spark)), BatchId("first"))
    by_county_slot = (
        readings(spark).join(customers_df, "account_id").groupBy("county", "ts")
    )
    assert to_multiset(job.read()) == to_multiset(
        by_county_slot.agg(F.count("*"), F.sum("kwh"), F.max("kwh"))
    )
    assert metrics.shuffled < 1.4 * ROW_COUNT


def simulate_large_input(df, folder, configure, monkeypatch):
    """Write `df` to many files and read it back, with limits lowered so one file fills a task."""
    monkeypatch.setattr(sizing, "TASK_ROWS", ROW_COUNT // 16)
    configure({"spark.sql.leafNodeDefaultParallelism": "2"})
    df.write.option("maxRecordsPerFile", ROW_COUNT // 16).parquet(str(folder))
    return df.sparkSession.read.parquet(str(folder))


def rows_per_grouping_task(metrics: SimpleNamespace) -> float:
    """Return the mean input rows per task for the scan stage that shuffles the most records."""
    stage = max(metrics.grouping, key=lambda s: s.shuffleWriteRecords())
    return stage.inputRecords() / stage.numTasks()


def test_gap_model_aggregation_tasks_scale_with_input_size(
    spark, tmp_path, configure, monkeypatch
):
    readings_df = simulate_large_input(
        readings(spark), tmp_path / "readings", configure, monkeypatch
    )
    is_held_out = F.expr("ts = timestamp_ntz'2024-01-03 12:00:00'")
    slots_df = (
        readings_df.filter(is_held_out)
        .select(*FILE_ACCOUNT_KEYS, "ts")
        .localCheckpoint()
    )
    calendar_df = make_calendar(spark).localCheckpoint()
    with spending(spark) as metrics:
        assert (
            len(
                impute_with_model(
                    slots_df, readings_df.filter(~is_held_out), calendar_df
                ).collect()
            )
            == 10
        )
    assert rows_per_grouping_task(metrics) < 2 * sizing.TASK_ROWS
