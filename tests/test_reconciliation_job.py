"""End-to-end CLI tests for reconciliation, file merging and the full pipeline."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from gridtally.cli import main
from gridtally.sources.delimited import MissingColumnError
from tests.support import METER_HEADER, read_lines, list_visible_files, write_lines
from tests.worked_example import INPUT_FILES

pytestmark = pytest.mark.usefixtures("spark")

LOG_HEADER = "Source|Distination|File_Size|Row_Count|Time"


@pytest.fixture
def home(tmp_path) -> Path:
    for name, lines in INPUT_FILES.items():
        write_lines(tmp_path / name, *lines)
    return tmp_path


def run(command: str, base_dir: Path, paths: str, *options: str) -> None:
    main([command, *(f"{base_dir}/{path}" for path in paths.split()), *options])


def reconcile(base_dir: Path, *options: str) -> None:
    inputs = "customers/*.csv readings/*.csv north.csv south.csv"
    run(
        "reconcile",
        base_dir,
        f"{inputs} out/usage.csv out/filed.csv out/both.csv lookups",
        *options,
    )


def run_all(base_dir: Path, *options: str, output: str = "out") -> None:
    inputs = "landing holidays.txt customers/*.csv north.csv south.csv lookups"
    run("run-all", base_dir, f"{inputs} {output}", *options)


def test_reconcile_writes_reports_quarantine_and_audit(home):
    write_lines(home / "out/dataset_audit.csv", "from the run before")
    reconcile(home)

    industry_fields = "Power|Industrial|Utilities"
    expected_usage = [
        "account_id|naics_cis|zip|service_address|sum_kwh|fips_county|naics_description"
        "|major_sector|naics_category|electric_utility_service_area|naics_ab1|Year_Month"
        "|sum_Extrapolated_value|county",
        f"A|221100|93721|1 A ST CA 93721-1234|12.0|6019|{industry_fields}|North|U1|1712|2.0|Fresno",
        f"B|221100|93721|2 B ST CA 93721|5.0|6019|{industry_fields}|North|U1|1712||Fresno",
        f"C|221100|92701|3 C ST CA 92701|3.0|6059|{industry_fields}|South|U1|1712||Orange",
    ]
    expected_filings = [
        "NAICS|countyCode|q_yearmonth|sum_qfer_kwh",
        "221100|6019|1701|7.0",
        "221100|6019|1712|150.0",
    ]
    assert read_lines(home / "out/usage.csv") == expected_usage
    assert read_lines(home / "out/filed.csv") == expected_filings
    assert read_lines(home / "out/both.csv") == [
        f"{expected_usage[0]}|{expected_filings[0]}",
        f"{expected_usage[1]}|{expected_filings[2]}",
        f"{expected_usage[2]}|{expected_filings[2]}",
    ]
    assert read_lines(home / "out/quarantine.csv")[1:] == [
        "A|12/32/17|00:00:00|99|1|N|bad_date",
        "A||00:00:00|99|1|N|bad_date",
    ]
    header, *audit_lines = read_lines(home / "out/dataset_audit.csv")
    assert header == "Source|Destination|Size|Row_Count|Time"
    assert [
        line.replace(f"{home}/", "").rpartition("|")[0] for line in audit_lines
    ] == [
        "archived_readings: readings/*.csv|out/usage.csv|NIL|7",
        "customer_accounts: customers/*.csv|out/usage.csv|NIL|6",
        "filings_north: north.csv|out/usage.csv|NIL|1",
        "filings_south: south.csv|out/usage.csv|NIL|2",
    ]


def test_fewer_join_keys_match_more_rows(home):
    reconcile(home, "--match-on", "industry", "county")
    assert len(read_lines(home / "out/both.csv")) == 1 + 2 * 2


def test_reconcile_supports_quoted_files_and_custom_state(home):
    customer = 'A|"1 ""A"" ST, RENO NV 93721"|221100'
    write_lines(
        home / "customers/one.csv", INPUT_FILES["customers/one.csv"][0], customer
    )
    write_lines(
        home / "lookups/county_nv.csv",
        "county_name|fips_county|state",
        "Fresno|32031|Nev",
    )
    write_lines(
        home / "south.csv", INPUT_FILES["south.csv"][0], '2017|12|"32031"|221100|9'
    )
    reconcile(home, "--quoted", "--state", "Nev", "NV", "--county-code-length=5")
    _, row = (line.split("|") for line in read_lines(home / "out/both.csv"))
    assert (row[3], row[5], row[-1]) == ('1 "A" ST, RENO NV 93721', "32031", "9.0")


def test_missing_column_fails_before_writing_output(home):
    write_lines(home / "lookups/zips.csv", "zip|county")
    with pytest.raises(MissingColumnError, match="electric_utility_service_area"):
        reconcile(home)
    assert not (home / "out").exists()


def test_pipeline_rerun_does_not_duplicate_rows(home):
    run_all(home)
    run_all(home)
    _, row = read_lines(home / "out/reports/reconciliation.csv")
    assert row.split("|")[4] == "9.0"
    assert len(read_lines(home / "out/curated/x/a.csv")) == 1 + 3
    assert len(read_lines(home / "out/quarantine/x/a.csv")) == 1 + 1
    assert len(read_lines(home / "out/reports/curation_log.csv")) == 1 + 2


def test_stale_outputs_are_not_reconciled(home):
    reading = "A|12/02/17|00:00:00|5|1"
    write_lines(home / "landing/b.csv", METER_HEADER, reading)
    run_all(home)
    (home / "landing/x/a.csv").rename(home / "landing/x/renamed.csv")
    write_lines(home / "landing/b.csv", METER_HEADER.replace("kwh", "energy"), reading)
    run_all(home)
    run_all(home, output="fresh")
    for name in ("account_usage.csv", "reconciliation.csv"):
        assert read_lines(home / "out/reports" / name) == read_lines(
            home / "fresh/reports" / name
        )
    assert read_lines(home / "out/reports/reconciliation.csv")[1].split("|")[4] == "9.0"


def test_pipeline_applies_options_and_resumes_after_curation(home):
    options = (
        f"--journal={home}/journal",
        "--fallback-kwh=0.5",
        "--match-on",
        "industry",
    )
    write_lines(home / "north.csv", "a|b|c|d|e")
    with pytest.raises(MissingColumnError):
        run_all(home, *options)
    curated_before = list_visible_files(home / "out/curated")
    write_lines(home / "north.csv", *INPUT_FILES["north.csv"])
    run_all(home, *options)
    assert list_visible_files(home / "out/curated") == curated_before
    rows = read_lines(home / "out/reports/reconciliation.csv")[1:]
    assert [row.split("|")[4] for row in rows] == ["9.5"] * 2


def test_readings_with_all_fields_empty_are_quarantined(home):
    write_lines(home / "readings/two.csv", f"{METER_HEADER}|status", "|||||", "|||||")
    reconcile(home)
    assert read_lines(home / "out/quarantine.csv").count("||||||no_account") == 2


def test_reconcile_fails_on_readings_schema_mismatch(home):
    write_lines(home / "readings/two.csv", METER_HEADER, "A|12/02/17|00:00:00|5|1")
    with pytest.raises(Exception, match="CSV header"):
        reconcile(home)


def test_usage_joins_to_customer_version_as_of_reading_date(home):
    header = INPUT_FILES["customers/one.csv"][0]
    extracts = {
        "2017-11-01": ["A|1 A ST CA 93721|221100", "C|3 C ST CA 90000|221100"],
        "2017-12-05": [
            "A|9 Z ST CA 92701|221100",
            "B|2 B ST CA 93721|221100",
            "D||221100",
        ],
    }
    for extract_date, rows in extracts.items():
        write_lines(home / f"dated/extract_{extract_date}.csv", header, *rows)
    write_lines(
        home / "readings/two.csv", f"{METER_HEADER}|status", "A|12/05/17|0:0:0|7|1|N"
    )
    zips = [*INPUT_FILES["lookups/zips.csv"], "93721|Fresno|South"]
    write_lines(
        home / "elsewhere/areas.txt", *zips, "90000|Fresno|North", "90000|Orange|North"
    )

    paths = "dated/*.csv readings/*.csv lookups usage.csv"
    run("usage-by-version", home, paths, f"--zip-areas={home}/elsewhere/*.txt")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("usage-by-version", home, paths, f"--counties={home}/nowhere/*.txt")
    with pytest.raises(Exception, match="no date in the name"):
        run("usage-by-version", home, paths.replace("dated", "customers"))
    assert read_lines(home / "usage.csv")[1:] == [
        "A|1712|1|221100|6019|placed|12.0|2.0",
        "A|1712|2|221100|6059|placed|7.0|",
        "B|1712|1|221100|6019|placed|5.0|",
        "C|1712|1|221100||ambiguous|3.0|",
        "D|1712|1|221100||unmatched|1.0|",
        "E|1712||||no_customer|1.0|",
    ]


def test_failed_stage_stops_downstream_stages(home):
    write_lines(home / "north.csv", "a|b|c|d|e")
    with pytest.raises(MissingColumnError):
        run_all(home)
    assert (home / "out/curated/x/a.csv").exists()
    assert not (home / "out/reports").exists()


def test_merge_logs_drops_only_header_lines(tmp_path):
    write_lines(
        tmp_path / "logs/1.csv", LOG_HEADER, "a|b| 1 |x|", LOG_HEADER, "Source||||"
    )
    write_lines(tmp_path / "logs/2.csv", LOG_HEADER, "a|b| 1 |x|", "||||")
    write_lines(tmp_path / "logs/3.txt", LOG_HEADER, "not|a|log||")
    logs_before = list_visible_files(tmp_path / "logs")
    for _ in range(2):
        run("merge-logs", tmp_path, "logs/*.csv merged.csv")
        expected_rows = ["Source||||", "a|b| 1 |x|", "a|b| 1 |x|", "||||"]
        assert read_lines(tmp_path / "merged.csv") == [LOG_HEADER, *expected_rows]
    assert list_visible_files(tmp_path / "logs") == logs_before


def test_unmatched_log_pattern_preserves_merged_file_by_default(tmp_path):
    write_lines(tmp_path / "merged.csv", LOG_HEADER, "a|b|c|d|e")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("merge-logs", tmp_path, "lgos/*.csv merged.csv")
    assert read_lines(tmp_path / "merged.csv") == [LOG_HEADER, "a|b|c|d|e"]
    run("merge-logs", tmp_path, "lgos/*.csv merged.csv", "--allow-unmatched")
    assert read_lines(tmp_path / "merged.csv") == [LOG_HEADER]


def test_merge_extracts_accepts_multiple_patterns(home):
    run("merge-extracts", home, "customers/o*.csv customers/t*.csv customers/all.csv")
    first_extract = INPUT_FILES["customers/one.csv"]
    second_extract = INPUT_FILES["customers/two.csv"]
    assert read_lines(home / "customers/all.csv") == first_extract + second_extract[1:]


@pytest.mark.parametrize(
    "pattern", ["customers/*.csv", "customers", "{old/x,customers}/*.csv"]
)
def test_rejects_target_matching_input_pattern(home, pattern):
    with pytest.raises(ValueError, match="among the inputs"):
        run("merge-extracts", home, f"{pattern} customers/all.csv")


@pytest.mark.parametrize("audit", ["north.csv", "readings/audit.csv", "out/usage.csv"])
def test_rejects_output_path_colliding_with_input_or_other_output(home, audit):
    files_before = list_visible_files(home)
    with pytest.raises(ValueError, match="among the inputs|path of its own"):
        reconcile(home, "--audit", f"{home}/{audit}")
    assert list_visible_files(home) == files_before
