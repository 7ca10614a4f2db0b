from pathlib import Path

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar

from gridtally.cli import main
from gridtally.queries.catalog import all_queries
from gridtally.queries.gaps_sql import GAPS
from gridtally.sources.feeds import read_holidays
from gridtally.sources.stored import BatchId
from gridtally.streaming.monitors import OpenGaps
from tests.support import (
    METER_HEADER,
    assert_matches_sql,
    read_lines,
    list_visible_files,
    write_lines,
)
from tests.worked_example import INPUT_FILES


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["curate", "in", "holidays"],
        ["curate", "in", "holidays", " "],
        ["query", "x", "a", "b"],
    ],
)
def test_missing_blank_and_unknown_arguments_fail(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_curate_with_hourly_meters(spark, tmp_path):
    write_lines(
        tmp_path / "in/a.csv", METER_HEADER, "A|1/1/24|0:0:0|1|1", "A|1/1/24|2:0:0|1|1"
    )
    holidays_path = write_lines(tmp_path / "holidays.txt", "date")
    options = ["--step-minutes=60", "--threshold-minutes=80", "--fallback-kwh=0.5"]
    options.append(f"--log-folder={tmp_path}/logs")
    main(
        ["curate", f"{tmp_path}/in", holidays_path, f"{tmp_path}/out/filled_", *options]
    )
    assert (
        read_lines(tmp_path / "out/filled_a.csv")[1] == "A|01/01/24|01:00:00|0.5|0.0|Y"
    )
    assert len(list(tmp_path.glob("logs/metadata_Raw_*.csv"))) == 1


def test_query_writes_parquet(spark, tmp_path, awkward_tables):
    main(["query", "detect_gaps", awkward_tables, f"{tmp_path}/gaps"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/gaps"), GAPS, awkward_tables)


def test_stream_processes_available_files_and_stops(spark, tmp_path):
    for hour in (0, 1):
        line = f"f|A|1/1/24|{hour}:0:0|1|1|2024-01-02 00:00:00"
        write_lines(tmp_path / f"in/{hour}.csv", "header", line)
    main(["stream", "open-gaps", f"{tmp_path}/in", f"{tmp_path}/out", "--max-files=1"])
    job = OpenGaps(spark, f"{tmp_path}/out")
    assert job.read().first().missing_slots == 3
    assert job.table.includes(BatchId("stream", 1))


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []


def test_discover_writes_file_listing(spark, tmp_path):
    write_lines(tmp_path / "in/x/a.csv", METER_HEADER)
    main(["discover", f"{tmp_path}/in", f"{tmp_path}/found.csv"])
    name, depth, size, _, is_meter_file = read_lines(tmp_path / "found.csv")[1].split(
        "|"
    )
    assert (name, depth, size, is_meter_file) == ("x/a.csv", "1", "34", "true")


def test_federal_holidays_match_pandas_calendar(spark, tmp_path):
    main(["holidays", f"{tmp_path}/holidays.csv", "--years", "2012", "2030"])
    actual = read_holidays(spark, f"{tmp_path}/holidays.csv").collect()
    expected = USFederalHolidayCalendar().holidays("2012-01-01", "2030-12-31")
    assert sorted(day for (day,) in actual) == list(expected.date)


def test_stream_commands_with_additional_inputs(spark, tmp_path):
    for name, lines in INPUT_FILES.items():
        write_lines(tmp_path / name, *lines)
    raw_lines = [
        f"f|A|12/1/17|0:{minute}:0|1|1|2017-12-02 00:00:00" for minute in (0, 30)
    ]
    write_lines(tmp_path / "raw/a.csv", "header", *raw_lines)
    for utility in ("north", "south"):
        write_lines(tmp_path / utility / "a.csv", *INPUT_FILES[f"{utility}.csv"])

    def run_and_count_rows(command: str, paths: str, table: str) -> int:
        main([command, *(f"{tmp_path}/{path}" for path in (*paths.split(), command))])
        return spark.read.parquet(f"{tmp_path}/{command}/{table}/data/*").count()

    assert run_and_count_rows("stream-curate", "raw holidays.txt", "estimates") == 1
    assert (
        run_and_count_rows("stream-county-load", "raw customers lookups", "curve") == 2
    )
    paths = "readings north south customers lookups"
    assert run_and_count_rows("stream-reconcile", paths, "reconciliation") == 2


def test_compact_is_noop_after_stream_auto_compaction(spark, tmp_path, capsys):
    for minute in (0, 15):
        line = f"f|A|1/1/24|0:{minute}:0|1|1|2024-01-02 00:00:00"
        write_lines(tmp_path / f"in/{minute}.csv", "header", line)
    paths = (
        f"{tmp_path}/in",
        write_lines(tmp_path / "holidays.txt", "date"),
        f"{tmp_path}/out",
    )
    main(["stream-curate", *paths, "--max-files=1", "--tidy-every=2"])
    (observed_file,) = tmp_path.glob("out/observed/**/*.parquet")
    assert spark.read.parquet(str(observed_file)).count() == 2

    files_before = list_visible_files(tmp_path)
    main(["compact", f"{tmp_path}/out"])
    assert list_visible_files(tmp_path) == files_before and not capsys.readouterr().out


def test_release_separates_withheld_rows_from_public_output(
    spark, tmp_path, awkward_tables
):
    main(["release", awkward_tables, str(tmp_path), "--min-accounts=1000000"])
    header = "detail_level|year_month|county|major_sector|accounts|sum_kwh"
    assert read_lines(tmp_path / "public/usage.csv") == [header]
    assert len(read_lines(tmp_path / "internal/withheld.csv")) > 1
