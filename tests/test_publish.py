import pytest
from pyspark.sql import functions as F

from gridtally.common import concatenation
from gridtally.common.storage import Storage
from gridtally.layouts import identity_layout
from gridtally.sources import publish
from tests.support import make_df, read_lines, write_lines


@pytest.fixture(params=["by part", "by file", "in place"])
def joining(request, monkeypatch, configure):
    """Run the test with each strategy for concatenating part files."""
    if request.param == "by file":
        monkeypatch.setattr(concatenation, "copy_by_part", concatenation.copy_by_file)
    if request.param == "in place":
        raw_fs_class = "org.apache.hadoop.fs.RawLocalFileSystem"
        configure({"fs.file.impl": raw_fs_class, "fs.file.impl.disable.cache": "true"})


@pytest.mark.usefixtures("joining")
def test_write_file_concatenates_parts_and_overwrites_target(spark, tmp_path):
    target = write_lines(tmp_path / "out.csv", "old")
    publish.write_file(
        spark.range(500, numPartitions=7).filter("id > 99"), {"id": "No"}, target
    )
    assert read_lines(tmp_path / "out.csv") == ["No", *map(str, range(100, 500))]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["out.csv"]


@pytest.mark.usefixtures("joining")
def test_large_file_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    file_name = F.when(F.col("id") < 1003, "x/small.csv").otherwise("large.csv")
    lines = spark.range(1000, 9000, numPartitions=8).select(
        file_name.alias("name"), F.col("id").cast("string").alias("line")
    )
    headers = {"large.csv": "z", "x/small.csv": "y", "empty.csv": "x"}
    with publish.staging_folder(spark, f"{tmp_path}/") as staging_dir:
        moves = publish.stage_files(lines, headers, f"{tmp_path}/new_", staging_dir)
        assert [move.staged.endswith("/whole") for move in moves] == [
            True,
            False,
            False,
        ]
        publish.publish(spark, moves)
    assert read_lines(tmp_path / "new_large.csv") == ["z", *map(str, range(1003, 9000))]
    assert read_lines(tmp_path / "new_x/small.csv") == ["y", "1000", "1001", "1002"]
    assert read_lines(tmp_path / "new_empty.csv") == ["x"]


@pytest.mark.usefixtures("joining")
def test_file_with_hadoop_checksum_is_readable_after_overwrite(spark, tmp_path):
    target = f"{tmp_path}/out.csv"
    Storage(spark).create(target, b"old, with a checksum beside it\n")
    publish.write_file(spark.range(1), identity_layout("id"), target)
    assert [line for (line,) in spark.read.text(target).collect()] == ["id", "0"]


def test_grouped_lines_are_written_after_header_without_shuffle(spark, tmp_path):
    lines = spark.range(100, 400, numPartitions=3).selectExpr(
        "'a.csv' name", "string(id) line"
    )
    with publish.staging_folder(spark, f"{tmp_path}/") as staging_dir:
        ungrouped = lines.filter("line = '399'")
        grouped = lines.filter("line < '399'")
        moves = publish.stage_files(
            ungrouped, {"a.csv": "z"}, f"{tmp_path}/", staging_dir, grouped
        )
        assert len(list(tmp_path.rglob("part-*"))) == 1 + 3
        publish.publish(spark, moves)
    assert read_lines(tmp_path / "a.csv") == ["z", *map(str, range(100, 400))]


def test_part_files_match_single_file_output(spark, tmp_path):
    df = make_df(
        spark, "x string, y string", [(' "a, b" ', ""), (None, None), ("#\\", "é")]
    )
    publish.write_file(df, {"x": "X", "y": "Y"}, f"{tmp_path}/whole.csv")
    publish.write_parts(df, {"x": "X", "y": "Y"}, f"{tmp_path}/parts")
    header, *lines = read_lines(tmp_path / "whole.csv")
    parts = [read_lines(path) for path in (tmp_path / "parts").glob("*.csv")]
    assert {part[0] for part in parts} == {header}
    assert sorted(line for part in parts for line in part[1:]) == lines


def test_empty_dataframe_writes_header_only(spark, tmp_path):
    publish.write_file(spark.range(0), identity_layout("id"), f"{tmp_path}/out.csv")
    assert read_lines(tmp_path / "out.csv") == ["id"]


def test_failed_write_preserves_existing_file(spark, tmp_path):
    target = write_lines(tmp_path / "out.csv", "old")
    with pytest.raises(Exception, match="tab or a line break"):
        publish.write_file(
            make_df(spark, "text string", [("a\tb",)]), identity_layout("text"), target
        )
    assert read_lines(tmp_path / "out.csv") == ["old"]
    assert [path.name for path in tmp_path.iterdir()] == ["out.csv"]


def test_write_file_does_not_overwrite_directory(spark, tmp_path):
    write_lines(tmp_path / "out/keep.csv", "kept")
    with pytest.raises(IsADirectoryError):
        publish.write_file(spark.range(1), identity_layout("id"), f"{tmp_path}/out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["keep.csv"]


def test_overwrites_file_via_hadoop_without_local_mount(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Storage, "mounted_path", lambda self, path: None)
    for row_count in (3, 1):
        publish.write_file(
            spark.range(row_count), identity_layout("id"), f"{tmp_path}/x/out.csv"
        )
    assert read_lines(tmp_path / "x/out.csv") == ["id", "0"]
