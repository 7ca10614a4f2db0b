import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridtally.common.scratch import temporary_folder, materialize, get_scratch_root
from gridtally.operators.estimates import fill_gaps
from gridtally.operators.gaps import detect_gaps
from gridtally.operators.readings import format_readings
from gridtally.plans.customer_tables import (
    CustomerHistory,
    CustomerMaster,
    list_extract_dates,
)
from gridtally.plans.quarantine import Quarantine
from gridtally.queries import incremental_sql
from gridtally.sources.stored import BatchId, StoredTable
from gridtally.sources.tables import Tables
from gridtally.streaming.monitors import OpenGaps
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    list_visible_files,
)

SCHEMA = "month string, n bigint"
RAW_SCHEMA = (
    "account_id string, read_date string, read_time string, kwh string, peak_kwh string"
)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, f"{tmp_path}/table [1]", SCHEMA, F.col("month"))
    stored_table.append(
        make_df(spark, SCHEMA, [("0101", 1), ("0102", 2)]), BatchId("first")
    )
    return stored_table


def add_up(rows):
    return rows.groupBy("month").agg(F.sum("n").alias("n"))


def get_changed_files(table: StoredTable, before: dict) -> set[str]:
    after = table.partitions()
    return {
        name
        for name in before.keys() | after.keys()
        if after.get(name) != before.get(name)
    }


def make_raw_readings(spark, start: str, num_days: int):
    """Generate raw readings for two accounts, with periodic gaps and a gap around each midnight."""
    ts = F.expr(f"timestampadd(MINUTE, id div 2 * 15, timestamp_ntz'{start}')")
    intervals_df = spark.range(num_days * 192).filter(
        "id % 37 > 0 and id % 192 between 4 and 187"
    )
    return format_readings(intervals_df.withColumn("ts", ts)).selectExpr(
        "'f' as source_file",
        "string(id % 2) as account_id",
        "read_date",
        "read_time",
        "string(id % 11) as kwh",
        "'1' as peak_kwh",
    )


def test_batch_replay_is_idempotent(spark, table):
    for _ in range(2):
        table.append(make_df(spark, SCHEMA, [("0101", 5)]), BatchId("second"))
        table.merge(make_df(spark, SCHEMA, [("0102", 5)]), add_up, BatchId("stream", 7))
    assert to_multiset(table.read()) == to_multiset(
        [("0101", 1), ("0101", 5), ("0102", 7)]
    )


def test_merge_rewrites_only_affected_partitions_and_preserves_snapshots(spark, table):
    before = table.partitions()
    snapshot_df = table.read()
    table.merge(make_df(spark, SCHEMA, [("0102", 5)]), add_up)
    assert table.partitions()["0101"] == before["0101"]
    assert to_multiset(table.read(["0102"])) == to_multiset([("0102", 7)])
    assert to_multiset(snapshot_df) == to_multiset([("0101", 1), ("0102", 2)])
    assert [
        folder.endswith(*before["0102"]) for folder in table.superseded_folders()
    ] == [True]


def test_failed_merge_leaves_table_unchanged(spark, table):
    def fail(rows):
        return rows.withColumn(
            "n", F.when(F.col("n") == 2, F.raise_error("lost")).otherwise(0)
        )

    with pytest.raises(Exception, match="lost"):
        table.merge(table.read(), fail, BatchId("stream"))
    assert to_multiset(table.read()) == to_multiset([("0101", 1), ("0102", 2)])
    assert not table.includes(BatchId("stream"))


def test_replace_with_empty_df_clears_partition(spark, table):
    table.replace(make_df(spark, SCHEMA, []), ["0101"])
    assert to_multiset(table.read()) == to_multiset([("0102", 2)])


def test_merge_handles_null_partition_values(spark, table):
    for _ in range(2):
        table.merge(make_df(spark, SCHEMA, [(None, 5)]), add_up)
    assert to_multiset(table.read()) == to_multiset(
        [("0101", 1), ("0102", 2), (None, 10)]
    )


def test_merge_detects_concurrent_write(spark, table):
    def sum_with_concurrent_write(rows):
        table.append(make_df(spark, SCHEMA, [("0101", 5)]), BatchId("other"))
        return add_up(rows)

    with pytest.raises(FileExistsError):
        table.merge(table.read(), sum_with_concurrent_write)
    assert to_multiset(table.read()) == to_multiset(
        [("0101", 1), ("0101", 5), ("0102", 2)]
    )


def test_table_rejects_bucket_count_change(spark, tmp_path):
    table = StoredTable.by_key(spark, str(tmp_path), SCHEMA, "month", 4)
    table.overwrite(make_df(spark, SCHEMA, [("0101", 1)]))
    with pytest.raises(ValueError, match="not written with 14 buckets"):
        StoredTable.by_key(spark, str(tmp_path), SCHEMA, "month", 14)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://host", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_data_is_written_to_checkpoint_dir_and_cleaned_up(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with temporary_folder(session, "test") as scratch_dir:
        assert materialize(session.range(3), scratch_dir).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.iterdir())


def test_quarantine_overwrites_rows_per_delivery(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path), "n int")
    for delivery, numbers in [
        ("a/1", [1]),
        ("é", [2]),
        ("é", [2]),
        ("c", [3]),
        ("c", []),
    ]:
        quarantine.put(make_df(spark, "n int", [(n,) for n in numbers]), delivery)
    assert to_multiset(quarantine.read()) == to_multiset([(1, "a/1"), (2, "é")])


def test_maintenance_compacts_and_removes_files_superseded_by_this_process(
    spark, table, tmp_path
):
    table.append(make_df(spark, SCHEMA, [("0101", 1)]), BatchId("second"))
    table.merge(make_df(spark, SCHEMA, [("0102", 5)]), add_up)
    expected_rows = to_multiset(table.read())
    file_listings = []
    assert table.footprint() == (4, 4)
    for _ in range(2):
        table.compact()
        table.remove_superseded()
        file_listings.append(list_visible_files(tmp_path))
    assert file_listings[0] == file_listings[1] and len(file_listings[0]) == 2 + 1
    assert (to_multiset(table.read()), table.footprint()) == (expected_rows, (2, 3))
    assert table.includes(BatchId("second"))


def test_maintenance_preserves_files_written_by_other_runs(spark, table, tmp_path):
    table.merge(make_df(spark, SCHEMA, [("0102", 5)]), add_up)
    copy_dir = shutil.copytree(tmp_path / "table [1]", tmp_path / "copy")
    copied_table = StoredTable(spark, str(copy_dir), SCHEMA, F.col("month"))
    before = list_visible_files(copy_dir)
    copied_table.remove_superseded()
    assert list_visible_files(copy_dir) == before
    assert len(copied_table.superseded_folders()) == 1


def test_customer_master_merge_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_tables
):
    extracts_df = Tables(spark, awkward_tables).customers
    extract_dates = list_extract_dates(extracts_df)
    master = CustomerMaster(spark, str(tmp_path))
    for extract_date in [*reversed(extract_dates), extract_dates[1]]:
        master.merge(
            extracts_df.filter(F.col("extract_date") == extract_date), str(extract_date)
        )
    assert_matches_sql(
        master.table.read(), incremental_sql.CUSTOMER_MASTER, awkward_tables
    )
    missing_account_df = extracts_df.filter("account_id is null or account_id = ' '")
    assert to_multiset(master.quarantine.read().drop("delivery")) == to_multiset(
        missing_account_df
    )


def test_history_inserts_late_extract_in_date_order(spark, tmp_path):
    schema = (
        "account_id string, service_address string, naics string, extract_date date"
    )
    history = CustomerHistory(spark, str(tmp_path))
    for month, address in [(1, "X"), (3, "X"), (2, "Y")]:
        history.merge(
            make_df(spark, schema, [("A", address, "1", date(2024, month, 1))])
        )
    versions_df = history.table.read().select(
        "version_no", "service_address", F.month("valid_to")
    )
    assert to_multiset(versions_df) == to_multiset(
        [(1, "X", 2), (2, "Y", 3), (3, "X", None)]
    )


def test_incremental_history_matches_full_rebuild(spark, tmp_path, awkward_tables):
    extracts_df = Tables(spark, awkward_tables).customers
    extract_dates = list_extract_dates(extracts_df)
    history = CustomerHistory(spark, str(tmp_path))
    for extract_date in [*extract_dates, extract_dates[-1]]:
        history.merge(extracts_df.filter(F.col("extract_date") == extract_date))
    assert_matches_sql(
        history.table.read(), incremental_sql.CUSTOMER_VERSIONS, awkward_tables
    )
