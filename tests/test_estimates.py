from datetime import date, datetime, timedelta
from itertools import count
from statistics import fmean

import pytest

from gridtally.operators.estimates import cascade_estimates, estimate_missing, fill_gaps
from gridtally.operators.gaps import detect_gaps
from gridtally.operators.usage import monthly_usage
from gridtally.queries import estimates as queries
from gridtally.queries.estimates_sql import ESTIMATES
from gridtally.queries.gaps_sql import CALENDAR
from gridtally.sources.tables import Tables
from tests.support import (
    READINGS_SCHEMA,
    assert_same_rows,
    parse_datetime,
    to_multiset,
    make_calendar,
    make_df,
    run_sql,
)


def make_readings_around_gap(account: str, day: str) -> list[tuple]:
    return [
        ("f", account, parse_datetime(f"{day} {time}"), 9.0)
        for time in ("00:00", "00:30")
    ]


def test_estimate_is_mean_of_non_null_donor_values(spark):
    donors = {
        "all": [(13, 1.0), (12, 2.0), (11, 6.0)],
        "blank": [(13, 1.0), (12, None), (11, 6.0)],
        "one": [(11, 1.0)],
        "repeated": [(13, 1.0), (13, 1.0), (12, 4.0)],
        "none": [(8, 5.0)],
    }
    rows = [
        row
        for account in donors
        for row in make_readings_around_gap(account, "2017-12-14")
    ]
    for account, donor_readings in donors.items():
        rows += [
            ("f", account, datetime(2017, 12, day, 0, 15), kwh)
            for day, kwh in donor_readings
        ]
    estimates_df = estimate_missing(
        make_df(spark, READINGS_SCHEMA, rows), make_calendar(spark)
    )
    slot_df = estimates_df.filter("ts = timestamp_ntz'2017-12-14 00:15:00'")
    assert to_multiset(slot_df.select("account_id", "kwh", "n_donors")) == to_multiset(
        [
            ("all", 3.0, 3),
            ("blank", 3.5, 2),
            ("one", 1.0, 1),
            ("repeated", 2.0, 3),
            ("none", None, 0),
        ]
    )


def test_repeated_donor_days_are_deduplicated(spark):
    rows = [
        *make_readings_around_gap("A", "2017-11-24"),
        ("f", "A", parse_datetime("2017-11-23 00:15"), 4.0),
    ]
    calendar_df = make_calendar(spark, date(2017, 11, 23), date(2017, 11, 24))
    estimates_df = estimate_missing(
        make_df(spark, READINGS_SCHEMA, rows), calendar_df
    ).filter("n_donors > 0")
    assert to_multiset(estimates_df) == to_multiset(
        [("f", "A", parse_datetime("2017-11-24 00:15"), "holiday", 4.0, 1)]
    )


def test_monthly_usage_includes_gap_estimates(spark):
    rows = [
        (
            "f",
            "A",
            datetime(2017, 12, day) + timedelta(minutes=15 * slot),
            day + slot / 100,
            1.0,
        )
        for day in (11, 12, 13, 14)
        for slot in range(96)
        if (day, slot) not in {(14, 1), (14, 2)}
    ]
    filled_df = fill_gaps(
        make_df(spark, f"{READINGS_SCHEMA}, peak_kwh double", rows),
        make_calendar(spark),
    )
    estimated_rows = filled_df.filter("status = 'Y'").orderBy("ts").collect()
    assert [row.kwh for row in estimated_rows] == pytest.approx([12.01, 12.02])
    assert [row.peak_kwh for row in estimated_rows] == [0.0, 0.0]
    (monthly_row,) = monthly_usage(filled_df, "ts").collect()
    assert monthly_row == (
        "A",
        "1712",
        pytest.approx(4978.40),
        pytest.approx(24.03),
        384,
    )


def test_fill_gaps_preserves_readings_and_leaves_no_gaps(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    filled_df = fill_gaps(tables.readings, tables.calendar)
    observed_df = filled_df.filter("status = 'N'").drop("status")
    assert_same_rows(observed_df, tables.readings.select(observed_df.columns))
    assert detect_gaps(filled_df).isEmpty()


def test_cascade_fills_long_outage_from_earlier_estimates(spark):
    missing_rows = [
        ("f", "A", datetime(2024, 1, day), None) for day in (3, 4, 5, 6, 8, 9)
    ]
    known_rows = [
        ("f", "A", datetime(2024, 1, 1), 1.0),
        ("f", "A", datetime(2024, 1, 2), 3.0),
    ]
    cascade_df = cascade_estimates(
        make_df(spark, READINGS_SCHEMA, known_rows + missing_rows), make_calendar(spark)
    )
    assert {row.ts.day: (row.kwh, row.fill_round) for row in cascade_df.collect()} == {
        1: (1.0, 0),
        2: (3.0, 0),
        3: (2.0, 1),
        4: (2.0, 1),
        5: (3.0, 1),
        6: (None, None),
        8: (pytest.approx(7 / 3), 2),
        9: (2.5, 2),
    }


def test_cascade_fills_entire_eighty_year_outage(spark):
    days = [datetime(2001, 1, 1) + timedelta(day) for day in range(80 * 365)]
    slots = [
        ("f", "A", ts, ts.weekday() // 5 + 1.0 if ts < days[7] else None) for ts in days
    ]
    cascade_df = cascade_estimates(
        make_df(spark, READINGS_SCHEMA, slots), make_calendar(spark)
    )
    assert to_multiset(cascade_df.select("ts", "kwh")) == to_multiset(
        (ts, ts.weekday() // 5 + 1.0) for ts in days
    )


def test_cascade_matches_iterative_reference_implementation(spark, tables):
    donors = {
        row["calendar_date"]: row["donors"]
        for row in run_sql(CALENDAR, tables).to_pylist()
    }
    slots = {
        (row["source_file"], row["account_id"], row["ts"]): row["kwh"]
        for row in run_sql(ESTIMATES, tables).to_pylist()
    }
    filled = {slot: (kwh, 0) for slot, kwh in slots.items() if kwh is not None}
    for fill_round in count(1):
        newly_filled = {}
        for file, account, ts in slots.keys() - filled.keys():
            donor_slots = {
                (file, account, datetime.combine(d, ts.time()))
                for d in donors[ts.date()]
            }
            if donor_values := [
                filled[slot][0] for slot in donor_slots if slot in filled
            ]:
                newly_filled[file, account, ts] = fmean(donor_values), fill_round
        if not newly_filled:
            break
        filled |= newly_filled
    expected = [(*slot, *filled.get(slot, (None, None))) for slot in slots]
    assert_same_rows(
        queries.cascade_estimates(spark, tables),
        make_df(spark, f"{READINGS_SCHEMA}, fill_round int", expected),
    )
