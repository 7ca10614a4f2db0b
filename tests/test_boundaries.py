"""Hand-computed boundary cases for the report thresholds. All data is synthetic."""

from datetime import date, datetime, timedelta

from gridtally.operators.deliveries import (
    compute_delivery_latency,
    detect_feed_outages,
    build_file_scorecard,
)
from gridtally.operators.disclosure import assign_disclosure_groups
from gridtally.operators.load import compute_coincident_peaks
from gridtally.operators.reconciliation import build_usage_rollup
from tests.support import READINGS_SCHEMA, parse_datetime, to_multiset, make_df

REPORT_SCHEMA = (
    "account_id string, year_month string, county string, major_sector string, sum_kwh double,"
    " sum_extrapolated_value double"
)


def quarter_hour_timestamp(slot: int, minutes: int = 0) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=15 * slot + minutes)


def test_outage_requires_at_least_two_and_80_percent_of_expected_accounts_missing(
    spark,
):
    reported_slots = {
        ("five/a.csv", "A"): [0, 1, 3, 4, 6],
        ("five/a.csv", "B"): [0, 3, 6],
        ("five/b.csv", "C"): [0, 6],
        ("five/b.csv", "D"): [0, 4],
        ("five/b.csv", "E"): [0, 4],
        ("alone/a.csv", "A"): [0, 6],
        ("top.csv", "A"): [0, 3],
        ("other.csv", "B"): [1, 3],
    }
    rows = [
        (*key, quarter_hour_timestamp(slot, 14), None)
        for key in reported_slots
        for slot in reported_slots[key]
    ]
    assert to_multiset(
        detect_feed_outages(make_df(spark, READINGS_SCHEMA, rows))
    ) == to_multiset(
        [
            ("five", quarter_hour_timestamp(1), quarter_hour_timestamp(3), 5, 4 + 5),
            ("five", quarter_hour_timestamp(5), quarter_hour_timestamp(6), 3, 3),
            ("", quarter_hour_timestamp(2), quarter_hour_timestamp(3), 2, 2),
        ]
    )


def test_scorecard_counts_duplicates_and_strictly_out_of_order_rows(spark):
    raw_readings = [
        ("A", "0:00:00", "1", 1),
        ("A", "0:00:00", "-1", 2),
        ("A", "0:00:00", "-0", 3),
        ("A", "0:15:00", "n/a", 2),
        ("A", "0:30:01", None, 2),
        ("A ", "0:00:00", "2", 9),
        (" ", "0:45:00", "-5", 0),
        ("A", "24:00:00", "-5", 0),
    ]
    rows = [
        ("f", account, "1/1/24", time, kwh, "1", quarter_hour_timestamp(n))
        for account, time, kwh, n in raw_readings
    ]
    rows.append(("junk", None, None, None, None, None, quarter_hour_timestamp(0)))
    schema = (
        "source_file string, account_id string, read_date string, read_time string, kwh string,"
        " peak_kwh string, received_at timestamp_ntz"
    )
    assert to_multiset(
        build_file_scorecard(make_df(spark, schema, rows))
    ) == to_multiset([("f", 8, 2, 2, 2, 1, 2, 1, 1), ("junk", 1, 1, 0, 0, 0, 0, 0, 0)])


def test_latency_uses_first_arrival_and_rounds_delays_down_and_percentile_ranks_up(
    spark,
):
    delays = [
        ("x/a", 0, 10),
        ("x/b", 0, 999_999),
        ("x/a", 1, 172_800.9),
        ("x/a", 2, 172_801),
    ]
    delays += [("x/a", 3, 5), ("top", 0, -0.5), *(("y/a", n, n + 1) for n in range(21))]
    rows = [
        (
            file,
            "A",
            quarter_hour_timestamp(n),
            quarter_hour_timestamp(n) + timedelta(seconds=delay),
        )
        for file, n, delay in delays
    ]
    schema = "source_file string, account_id string, ts timestamp_ntz, received_at timestamp_ntz"
    day = date(2024, 1, 1)
    assert to_multiset(
        compute_delivery_latency(make_df(spark, schema, rows))
    ) == to_multiset(
        [
            ("x", day, 4, 1, 10, 172_801, 172_801),
            ("y", day, 21, 0, 11, 20, 21),
            ("", day, 1, 0, -1, -1, -1),
        ]
    )


def test_rollup_deduplicates_accounts_within_each_group(spark):
    report_rows = [
        *[("A", "2401", "X", "Farm", 10.0, 5.0)] * 2,
        ("A", "2401", "Y", "Farm", 10.0, 5.0),
        ("B", "2401", "X", None, -10.0, None),
        ("A", "2402", "X", "Farm", 20.0, None),
    ]
    assert to_multiset(
        build_usage_rollup(make_df(spark, REPORT_SCHEMA, report_rows))
    ) == to_multiset(
        [
            (0, None, None, None, 2, 20.0, 5.0, 0.25),
            (1, "2401", None, None, 2, 0.0, 5.0, None),
            (1, "2402", None, None, 1, 20.0, None, 0.0),
            (2, "2401", "X", None, 2, 0.0, 5.0, None),
            (2, "2401", "Y", None, 1, 10.0, 5.0, 0.5),
            (2, "2402", "X", None, 1, 20.0, None, 0.0),
            (3, "2401", "X", "Farm", 1, 10.0, 5.0, 0.5),
            (3, "2401", "X", None, 1, -10.0, None, None),
            (3, "2401", "Y", "Farm", 1, 10.0, 5.0, 0.5),
            (3, "2402", "X", "Farm", 1, 20.0, None, 0.0),
        ]
    )
    empty_grand_total = (0, None, None, None, 0, None, None, None)
    assert to_multiset(
        build_usage_rollup(make_df(spark, REPORT_SCHEMA, []))
    ) == to_multiset([empty_grand_total])


def test_coincident_peak_shares_use_earliest_of_nearly_equal_peaks(spark):
    loads = [
        ("A", quarter_hour_timestamp(0), 1.0),
        ("A", quarter_hour_timestamp(0, 14), 2.0),
        ("B", quarter_hour_timestamp(0), 1.0),
    ]
    loads += [
        ("C", quarter_hour_timestamp(1), 4.0000001),
        ("unknown", quarter_hour_timestamp(2), 99.0),
        ("C", quarter_hour_timestamp(0), None),
    ]
    loads += [("B", parse_datetime("2024-02-01"), -1.0)]
    areas_df = make_df(
        spark, "account_id string, service_area string", zip("ABCA", "NNNS")
    )
    shares_df = compute_coincident_peaks(
        make_df(spark, READINGS_SCHEMA, [("f", *load) for load in loads]), areas_df
    )
    columns = (
        "service_area year_month account_id peak_start area_kwh account_kwh peak_share"
    )
    assert to_multiset(shares_df.select(columns.split())) == to_multiset(
        [
            ("N", "2401", "A", quarter_hour_timestamp(0), 4.0, 3.0, 0.75),
            ("N", "2401", "B", quarter_hour_timestamp(0), 4.0, 1.0, 0.25),
            ("S", "2401", "A", quarter_hour_timestamp(0), 3.0, 3.0, 1.0),
            ("N", "2402", "B", parse_datetime("2024-02-01"), -1.0, -1.0, None),
        ]
    )


def test_groups_failing_disclosure_rules_are_rolled_up_or_withheld(spark):
    usage = {
        ("2401", "X", "Farm"): [2.0, 1.0, 1.0, 0.0],
        ("2401", "X", "Shop"): [5.0, 1.0, 1.0],
        ("2401", "X", None): [3.0],
        ("2401", "Y", "Farm"): [1.0, 1.0],
        ("2401", "Z", "Farm"): [1.0],
        ("2402", "X", "Farm"): [1.0, 1.0],
    }
    report_rows = [
        (f"{key} {n}", *key, kwh, None)
        for key in usage
        for n, kwh in enumerate(usage[key])
    ]
    report_rows += [
        (report_rows[0][0], "2401", *county_sector, 2.0, None)
        for county_sector in [("X", None), ("Y", "Barn")]
    ]
    assert to_multiset(
        assign_disclosure_groups(
            make_df(spark, REPORT_SCHEMA, report_rows), min_accounts=3
        )
    ) == to_multiset(
        [
            (3, "2401", "X", "Farm", 3, 4.0),
            (2, "2401", "X", None, 4, 10.0),
            (1, "2401", None, None, 3, 3.0),
            (0, "2402", None, None, 2, 2.0),
        ]
    )
