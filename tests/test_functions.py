from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridtally.functions import codes, times, values
from tests.support import parse_datetime, make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against an {arguments: expected} mapping."""

    def assert_cases(column_func, cases: dict, argument_type: str = "string") -> None:
        arguments = [key if isinstance(key, tuple) else (key,) for key in cases]
        column_names = [f"c{index}" for index in range(len(arguments[0]))]
        df = make_df(
            spark,
            ", ".join(f"{name} {argument_type}" for name in column_names),
            arguments,
        )
        results = [
            result for (result,) in df.select(column_func(*column_names)).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_to_number_accepts_only_finite_decimals(check):
    valid = {"-1.5": -1.5, ".5": 0.5, "5.": 5.0, " +2E0 ": 2.0, "1e-3": 0.001}
    invalid = [
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1d",
        "0x1p3",
        "",
        ".",
        "1\n",
        "٣",
        None,
    ]
    check(values.to_number, valid | dict.fromkeys(invalid))


def test_to_number_accepts_numeric_columns(check):
    check(values.to_number, {Decimal("1.25"): 1.25}, "decimal(9, 2)")
    check(values.to_number, {1e-7: 1e-7, float("inf"): None}, "double")


def test_is_filled_trims_only_ascii_spaces(check):
    check(
        values.is_filled, {None: False, "": False, "  ": False, " a": True, " ": True}
    )


def test_parse_date_accepts_two_and_four_digit_years_and_rejects_invalid_dates(check):
    valid = {
        "01/05/17": date(2017, 1, 5),
        " 1/5/2017 ": date(2017, 1, 5),
        "2/29/20": date(2020, 2, 29),
        "12/31/99": date(2099, 12, 31),
    }
    invalid = [
        "02/30/24",
        "2/29/23",
        "00/00/00",
        "1/5/1917",
        "1/5/017",
        "2017-01-05",
        "",
        None,
    ]
    check(times.parse_date, valid | dict.fromkeys(invalid))


def test_parse_holiday_also_accepts_iso_dates(check):
    valid = dict.fromkeys(["01/09/24", " 2024-01-09"], date(2024, 1, 9))
    check(times.parse_holiday, valid | dict.fromkeys(["2024-1-9", "2024"]))


def test_parse_timestamp_ignores_daylight_saving(check):
    valid = {
        ("03/10/24", "02:15:00"): parse_datetime("2024-03-10 02:15"),
        ("11/3/24", " 1:2:3 "): parse_datetime("2024-11-03 01:02:03"),
    }
    invalid = [
        "24:00:00",
        "10:60:00",
        "10:00:60",
        "10:00",
        "10:00:00Z",
        "10:00:00.5",
        None,
    ]
    check(times.parse_timestamp, valid | {("01/05/24", time): None for time in invalid})


def test_timestamp_arithmetic_ignores_daylight_saving(check):
    dst_gap_ts = parse_datetime("2024-03-10 02:29:59")
    check(times.format_time, {dst_gap_ts: "02:29:59"}, "timestamp_ntz")
    check(times.format_date, {dst_gap_ts: "03/10/24"}, "timestamp_ntz")
    check(
        times.period_start,
        {dst_gap_ts: parse_datetime("2024-03-10 02:15")},
        "timestamp_ntz",
    )
    check(
        times.slot_of_day,
        {dst_gap_ts: 9, parse_datetime("2024-03-10 23:45"): 95},
        "timestamp_ntz",
    )
    check(
        times.seconds_between,
        {(parse_datetime("2024-03-10"), parse_datetime("2024-03-11")): 86400},
        "timestamp_ntz",
    )
    check(
        times.year_month,
        {parse_datetime("2001-01-31 23:59:59"): "0101"},
        "timestamp_ntz",
    )


def test_log_times_round_trip(check):
    valid = {
        "03/20/2024 2:05:09 PM": parse_datetime("2024-03-20 14:05:09"),
        "03/10/2024 2:30:00 AM": parse_datetime("2024-03-10 02:30"),
        "01/01/2024 12:00:00 AM": parse_datetime("2024-01-01 00:00"),
        "01/01/2024 12:59:59 PM": parse_datetime("2024-01-01 12:59:59"),
    }
    invalid = [
        "02/30/2024 1:00:00 PM",
        "01/01/2024 0:00:00 AM",
        "1/1/2024 1:00:00 PM",
        "Time",
    ]
    check(times.parse_log_time, valid | dict.fromkeys(invalid))
    check(
        times.format_log_time, {ts: text for text, ts in valid.items()}, "timestamp_ntz"
    )


def test_format_long_time(check):
    cases = {parse_datetime("2024-03-05 04:05:09"): "Tue Mar 05 04:05:09 UTC 2024"}
    check(times.format_long_time, cases, "timestamp_ntz")


def test_run_times_are_converted_to_utc(spark):
    run_time = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    literal = times.timestamp_literal(times.as_utc(run_time))
    assert spark.range(1).select(literal).first()[0] == parse_datetime(
        "2024-03-10 02:30"
    )


def test_zip_is_extracted_after_last_state_code(check):
    cases = {
        "1 A ST, FRESNO CA 93721-1234": "93721",
        "9 CAMINO RD UNIT 2-B, CARMEL CA93923 ": "93923",
        "5 B ST, RENO NV 89501-1": "5 B ST, RENO NV 89501",
        "1 a st ca 93721": "1 a st ca 93721",
        "1 A ST, FRESNO CA": "",
        "CA": "",
        None: "",
    }
    check(codes.zip_of, cases)


def test_filing_period_is_built_from_unvalidated_substrings(check):
    cases = {
        ("2017", "1"): "1701",
        ("17", "1"): "01",
        (None, "1"): "01",
        ("2017", None): "",
        ("2017", "123"): "1712",
    }
    check(codes.filing_period, cases)


def test_year_and_month_validation(check):
    check(codes.checked_year, {"2023": 2023, "23": None, " 2023": None, None: None})
    check(
        codes.checked_month,
        {"1": 1, "09": 9, "12": 12, "0": None, "13": None, "001": None},
    )


def test_status_containing_uppercase_y_marks_an_estimate(check):
    cases = {"Y": 2, "Y ": 2, "NY": 2, "y": None, "N": None, None: None}
    check(lambda status: codes.estimated_kwh(status, F.lit(2)), cases)


def test_feed_is_top_level_directory(check):
    check(
        codes.feed_of,
        {"a.csv": "", "north/a.csv": "north", "north/held/a.csv": "north"},
    )
