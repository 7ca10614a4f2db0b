"""Tests for the query plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridtally.common import joins
from gridtally.common.ranking import with_running_totals, with_previous_row
from gridtally.operators.blocks import SLOTS_PER_BLOCK, pack, unpack, join_slot_values
from gridtally.operators.gaps import build_contiguous_spans
from gridtally.operators.readings import FILE_ACCOUNT_KEYS
from gridtally.queries import customers, estimates, gaps, quality, reconciliation, usage
from gridtally.sources.feeds import read_curated
from gridtally.sources.tables import Tables
from tests.support import METER_HEADER, assert_same_rows, write_lines


def get_physical_plan(df) -> str:
    """Return the physical plan, which is the final AQE plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Disable broadcast joins and lower AQE size thresholds to simulate large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with a third of its rows on one hot key and some null keys."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(
        F.nullif(F.col("id") % 500, F.lit(1))
    )
    df = spark.range(60_000, numPartitions=8)
    return df.select(key.alias("key"), F.xxhash64("id").alias("n"))


@pytest.mark.parametrize(
    "query",
    [
        estimates.curate_readings,
        estimates.cascade_estimates,
        quality.flatline_runs,
        quality.feed_outages,
        quality.delivery_latency,
        usage.rolling_daily_usage,
        reconciliation.reconcile_by_month_industry,
        reconciliation.usage_rollup,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, awkward_tables, query
):
    plan = get_physical_plan(query(spark, awkward_tables))
    assert not re.findall("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_gap_detection_scans_once_with_column_pruning(spark, awkward_tables):
    plan = get_physical_plan(gaps.detect_gaps(spark, awkward_tables))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    columns = [re.sub(r"#\d+", "", scan) for scan in scans]
    assert columns == ["source_file,account_id,read_date,read_time"]


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (estimates.estimate_missing_readings, 1),
        (estimates.redundant_estimates, 1),
        (estimates.curate_readings, 2),
        (usage.filled_monthly_usage, 1),
        (quality.delivery_latency, 1),
        (reconciliation.top_accounts_by_county, 1),
        (reconciliation.allocate_filed_totals, 1),
    ],
)
def test_readings_scan_count(spark, awkward_tables, configure, query, scans):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan = get_physical_plan(query(spark, awkward_tables))
    assert len(re.findall(r"FileScan parquet \[[^\]]*read_date", plan)) == scans


def test_read_curated_scans_once_and_preserves_blank_rows(spark, tmp_path):
    for name in "ab":
        write_lines(tmp_path / f"{name} é.csv", f"{METER_HEADER}|status", "|||||", "")
    df = read_curated(spark, f"{tmp_path}/*.csv")
    assert df.collect() == [(None,) * 6] * 2
    assert get_physical_plan(df).count("FileScan") == 1


def test_small_lookups_are_broadcast_without_shuffle(spark, awkward_tables):
    plan = get_physical_plan(customers.enrich_customers(spark, awkward_tables))
    assert plan.count("BroadcastHashJoin") == 3
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookups_are_not_broadcast(spark, awkward_tables):
    assert "Broadcast" not in get_physical_plan(
        reconciliation.reconcile_by_cell(spark, awkward_tables)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_tables):
    plan = get_physical_plan(
        reconciliation.top_accounts_by_county(spark, awkward_tables)
    )
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("join", [joins.attach, joins.look_up])
def test_hot_key_triggers_skew_join_against_own_aggregate(lopsided, join):
    joined = join(lopsided, lopsided.groupBy("key").count(), "key")
    assert len(joined.collect()) == lopsided.where("key is not null").count()
    assert "skew=true" in get_physical_plan(joined)


def test_bucketed_windows_match_standard_windows(lopsided):
    bucket = F.shiftright("n", 58)
    ordered_window = Window.partitionBy("key").orderBy("n")
    assert_same_rows(
        with_running_totals(lopsided, ["key"], bucket, ["n"], F.lit(1)),
        lopsided.select(
            "*",
            F.count("*").over(ordered_window).alias("position"),
            F.count("*").over(Window.partitionBy("key")).alias("total"),
        ),
    )
    assert_same_rows(
        with_previous_row(lopsided, ["key"], bucket, "n").withColumn(
            "previous", F.col("previous.n")
        ),
        lopsided.withColumn("previous", F.lag("n").over(ordered_window)),
    )


def test_block_aggregates_match_group_by_timestamp(spark, awkward_tables):
    readings = Tables(spark, awkward_tables).readings
    blocks = pack(readings, FILE_ACCOUNT_KEYS, copies="count(*)", total="sum(kwh)")
    expected = readings.groupBy(*FILE_ACCOUNT_KEYS, "ts").agg(
        F.count("*").alias("copies"), F.sum("kwh").alias("total")
    )
    assert_same_rows(
        unpack(blocks).where("copies > 0").select(expected.columns), expected
    )
    joined = join_slot_values(
        expected.select(*FILE_ACCOUNT_KEYS, "ts"), "ts", blocks, FILE_ACCOUNT_KEYS
    )
    assert_same_rows(joined, expected)


def test_hot_account_readings_aggregate_to_few_blocks_and_spans(spark):
    readings = spark.range(96 * 1000).selectExpr(
        "'f' as source_file",
        "'summary' as account_id",
        "timestampadd(MINUTE, id % 96 * 15, timestamp_ntz'2024-01-01') as ts",
        "double(id) as kwh",
    )
    assert (
        pack(readings, FILE_ACCOUNT_KEYS, total="sum(kwh)").count()
        == 96 // SLOTS_PER_BLOCK
    )
    assert build_contiguous_spans(readings, FILE_ACCOUNT_KEYS).count() <= 3
