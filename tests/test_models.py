"""Validate exact models against NumPy and approximate models on holdout data."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.functions.codes import zip_of
from gridtally.functions.values import hash_bucket
from gridtally.models.addresses import repair_addresses
from gridtally.models.anomalies import score_days
from gridtally.models.donor_weights import learn_donor_weights
from gridtally.models.forecasts import forecast_days
from gridtally.models.gap_model import evaluate_on_holdout, impute_with_model
from gridtally.models.load_shapes import segment_accounts
from gridtally.models.regression import fit_blend
from gridtally.models.sectors import classify_sectors
from gridtally.operators.customers import get_account_sectors
from gridtally.operators.estimates import estimate_at, find_missing_slots
from gridtally.queries import models
from gridtally.queries.filings_sql import VALID_LINES
from gridtally.queries.gaps_sql import CALENDAR, DONOR_DAYS, MISSING_SLOTS
from gridtally.queries.quality import flatline_runs, spike_readings
from gridtally.queries.readings_sql import MEASURED_READINGS
from gridtally.queries.reconciliation_sql import VARIANCE
from gridtally.sources.tables import Tables
from tests.support import (
    READINGS_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    make_calendar,
    make_df,
    run_sql,
    table_folder,
)

POINTS_SQL = f"""
SELECT source_file, account_id, ts, avg(kwh) AS kwh FROM ({MEASURED_READINGS}) GROUP BY ALL
"""


@pytest.fixture
def large() -> str:
    """Return the path to a dataset with enough accounts for meaningful accuracy metrics."""
    return table_folder("sf0.01")


def mean_absolute_error(df, prediction_col: str) -> float:
    return df.agg(F.avg(F.abs(F.col(prediction_col) - F.col("actual_kwh")))).first()[0]


def perturb_readings(readings, condition):
    return readings.withColumn(
        "kwh", F.when(condition, F.col("kwh") * 7 + 3).otherwise(F.col("kwh"))
    )


def test_donor_weights_match_numpy(spark, tables):
    donor_joins = " ".join(
        f"""JOIN points d{n} ON d{n}.source_file = p.source_file AND d{n}.account_id = p.account_id
            AND d{n}.ts = donors[{n}] + p.ts::TIME"""
        for n in (1, 2, 3)
    )
    sql = f"""WITH points AS ({POINTS_SQL})
              SELECT day_class, d1.kwh AS a, d2.kwh AS b, d3.kwh AS c, p.kwh
              FROM points p JOIN ({CALENDAR}) ON calendar_date = p.ts::DATE {donor_joins}
              WHERE list_unique(donors) = 3"""
    expected = {}
    for day_class, samples in run_sql(sql, tables).to_pandas().groupby("day_class"):
        x, y = samples[["a", "b", "c"]].to_numpy(), samples.kwh.to_numpy()
        weights = np.linalg.lstsq(x, y)[0]
        rms_errors = [
            np.sqrt(np.mean((x @ w - y) ** 2)) for w in (weights, np.ones(3) / 3)
        ]
        if len(samples) >= 30:
            expected[day_class] = pytest.approx(
                (len(samples), *weights, *rms_errors), rel=1e-7
            )
    fitted = models.learn_donor_weights(spark, tables).collect()
    assert fitted and {row[0]: row[1:] for row in fitted} == expected


def test_identical_donors_get_equal_weights(spark):
    rows = [
        ("f", "A", datetime(2024, 1, 1) + timedelta(days), 0.7) for days in range(70)
    ]
    (fit,) = learn_donor_weights(
        make_df(spark, READINGS_SCHEMA, rows), make_calendar(spark)
    ).collect()
    assert fit[1:] == pytest.approx((47, 1 / 3, 1 / 3, 1 / 3, 0, 0), abs=1e-9)


def test_gap_evaluation_reports_holdout_actuals_and_donor_baseline(spark, tables):
    sql = f"""
        WITH points AS (SELECT *, day(ts) % 5 = 0 AND hour(ts) BETWEEN 10 AND 13 AS hidden
                        FROM ({POINTS_SQL}))
        SELECT p.source_file, p.account_id, p.ts, p.kwh AS actual_kwh, avg(d.kwh) AS donor_kwh
        FROM points p JOIN ({DONOR_DAYS}) ON calendar_date = p.ts::DATE
        LEFT JOIN points d ON d.source_file = p.source_file AND d.account_id = p.account_id
                          AND d.ts = donor_day + p.ts::TIME AND NOT d.hidden
        WHERE p.hidden GROUP BY ALL"""
    predictions = models.learned_gap_estimates(spark, tables)
    assert_matches_sql(
        predictions.where(F.abs("learned_kwh") < 1e9).drop("learned_kwh"), sql, tables
    )


def test_gap_model_outperforms_three_day_baseline(spark, large):
    predictions = models.learned_gap_estimates(spark, large).where(
        "donor_kwh is not null"
    )
    assert predictions.count() >= 1000
    assert mean_absolute_error(predictions, "learned_kwh") < mean_absolute_error(
        predictions, "donor_kwh"
    )


def test_gap_model_has_no_holdout_leakage(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    is_holdout = (F.hour("ts") == 1) & (F.dayofmonth("ts") % 2 == 0) | (
        F.col("account_id") == "001"
    )
    original, perturbed = (
        evaluate_on_holdout(readings, tables.calendar, is_holdout).drop("actual_kwh")
        for readings in (tables.readings, perturb_readings(tables.readings, is_holdout))
    )
    assert original.count() == original.where(F.abs("learned_kwh") < 1e9).count() > 0
    assert_same_rows(original, perturbed)


def test_gap_model_imputes_every_missing_slot(spark, tables):
    imputed = models.learned_missing_readings(spark, tables).where(
        F.abs("learned_kwh") < 1e9
    )
    assert_matches_sql(imputed.drop("learned_kwh"), MISSING_SLOTS, tables)


def test_gap_model_outperforms_baseline_on_realistic_gap_lengths_across_all_hours(
    spark, large
):
    tables = Tables(spark, large)
    slot_keys = ["source_file", "account_id", "ts"]
    points = materialize(
        tables.readings.groupBy(slot_keys).agg(F.avg("kwh").alias("kwh"))
    )
    shifted_gaps = find_missing_slots(points).withColumn(
        "ts", F.expr("ts + interval 79 hours")
    )
    train = materialize(points.join(shifted_gaps, slot_keys, "left_anti"))
    holdout = (
        points.join(shifted_gaps, slot_keys)
        .dropna()
        .withColumnRenamed("kwh", "actual_kwh")
    )
    baseline = materialize(estimate_at(holdout, train, tables.calendar))
    predictions = materialize(impute_with_model(baseline, train, tables.calendar))
    with_donors = predictions.where("n_donors > 0")
    assert with_donors.select(F.hour("ts")).distinct().count() == 24
    assert mean_absolute_error(with_donors, "learned_kwh") < 0.9 * mean_absolute_error(
        with_donors, "kwh"
    )
    no_donors = predictions.where("n_donors = 0").withColumn("nothing", F.lit(0))
    assert mean_absolute_error(no_donors, "learned_kwh") < 0.6 * mean_absolute_error(
        no_donors, "nothing"
    )


def evaluate_gap_model(spark, loads: np.ndarray, holdout_expr: str) -> float:
    """Return the gap model's holdout MAE on a single series of 15-minute loads."""
    timestamps = (
        datetime(2024, 1, 1) + timedelta(minutes=15 * step)
        for step in range(len(loads))
    )
    readings = make_df(
        spark,
        READINGS_SCHEMA,
        [("f", "A", ts, kwh) for ts, kwh in zip(timestamps, loads.tolist())],
    )
    return mean_absolute_error(
        evaluate_on_holdout(readings, make_calendar(spark), F.expr(holdout_expr)),
        "learned_kwh",
    )


def test_gap_model_uses_adjacent_readings_for_short_gaps(spark):
    random_hourly_loads = np.random.default_rng(0).uniform(1, 9, 24 * 30).repeat(4)
    assert (
        evaluate_gap_model(
            spark, random_hourly_loads, "day(ts) % 5 = 0 and minute(ts) = 30"
        )
        < 0.3
    )


def test_gap_model_captures_intra_hour_ramp(spark):
    daily_ramp = np.tile(np.arange(96.0) + 10, 30)
    assert (
        evaluate_gap_model(
            spark, daily_ramp, "day(ts) % 5 = 0 and hour(ts) between 7 and 9"
        )
        < 0.5
    )


@pytest.mark.parametrize(
    ("cases", "least", "most"), [(0, 0, 0), (2, 0.01, 0.5), (500, 0.95, 1)]
)
def test_blend_moves_away_from_prior_as_sample_size_grows(spark, cases, least, most):
    features = spark.range(cases).selectExpr(
        "9d + id % 3 as first", "11d - id % 4 as second"
    )
    blend = fit_blend(
        features.withColumn("truth", F.col("second")), ["first", "second"], "truth"
    )
    assert (
        least
        <= spark.sql("select 0d as first, 1d as second").select(blend).first()[0]
        <= most
    )


def test_daily_forecast_outperforms_naive_baseline(spark, large):
    result = models.forecast_daily_usage(spark, large)
    sql = f"""
        WITH days AS (SELECT account_id, ts::DATE AS read_day, 96 * avg(kwh) AS actual_kwh
                      FROM ({MEASURED_READINGS}) GROUP BY ALL)
        SELECT d.*, b.actual_kwh AS naive_kwh
        FROM days d JOIN days b ON b.account_id = d.account_id AND b.read_day = d.read_day - 1
        WHERE d.read_day >= DATE '2024-02-12'"""
    assert_matches_sql(
        result.where(F.abs("forecast_kwh") < 1e9).drop("forecast_kwh"), sql, large
    )
    assert mean_absolute_error(result, "forecast_kwh") < mean_absolute_error(
        result, "naive_kwh"
    )


def test_daily_forecast_has_no_lookahead_leakage(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    cutoff_date = date(2024, 3, 5)
    original, perturbed = (
        forecast_days(readings, tables.calendar, date(2024, 3, 3))
        .where(F.col("read_day") <= cutoff_date)
        .drop("actual_kwh")
        for readings in (
            tables.readings,
            perturb_readings(tables.readings, F.to_date("ts") >= cutoff_date),
        )
    )
    assert not original.isEmpty()
    assert_same_rows(original, perturbed)


def test_filing_forecasts_match_numpy(spark, awkward_tables, large):
    sql = f"""SELECT naics, county_code, 12 * (filing_year - 2020) + filing_month AS t,
                     sum(amount) AS total
              FROM ({VALID_LINES}) GROUP BY ALL"""
    for data_dir in (awkward_tables, large):
        expected = {}
        for key, series in (
            run_sql(sql, data_dir).to_pandas().groupby(["naics", "county_code"])
        ):
            if len(series) >= 12 and (series.t % 12).nunique() >= 3:
                t = np.append(series.t, series.t.max() + 1)
                design_matrix = np.column_stack(
                    [t**0, t, np.sin(np.pi * t / 6), np.cos(np.pi * t / 6)]
                )
                coefficients, (rss,), *_ = np.linalg.lstsq(
                    design_matrix[:-1], series.total
                )
                years, month = divmod(series.t.max(), 12)
                stats = (
                    coefficients[1],
                    design_matrix[-1] @ coefficients,
                    np.sqrt(rss / len(series)),
                )
                trend, forecast, rmse = (
                    pytest.approx(value, rel=1e-8) for value in stats
                )
                expected[key] = (
                    len(series),
                    trend,
                    date(2020 + years, month + 1, 1),
                    forecast,
                    rmse,
                )
        result = models.forecast_filed_totals(spark, data_dir).collect()
        assert result and {row[:2]: row[2:] for row in result} == expected


def test_raking_matches_reference_implementation(spark, tables):
    sql = f"FROM ({VARIANCE}) WHERE metered_kwh > 0 AND filed_kwh > 0"
    cells = [
        cell | {"raked_kwh": cell["metered_kwh"]}
        for cell in run_sql(sql, tables).to_pylist()
    ]
    for margin in ("naics", "county_code") * 20:
        groups = defaultdict(list)
        for cell in cells:
            groups[cell["year_month"], cell[margin]].append(cell)
        for group in groups.values():
            factor = sum(c["filed_kwh"] for c in group) / sum(
                c["raked_kwh"] for c in group
            )
            for cell in group:
                cell["raked_kwh"] *= factor
                cell["expansion_factor"] = cell["raked_kwh"] / cell["metered_kwh"]
    result = models.rake_usage_to_filings(spark, tables)
    expected = [[cell[name] for name in result.columns] for cell in cells]
    assert_same_rows(result, make_df(spark, result.schema.toDDL(), expected))


def test_load_shape_clusters_are_compact_and_deterministic(spark, large, tmp_path):
    sql = f"""SELECT account_id, list(kwh ORDER BY hour) AS means
              FROM (SELECT account_id, hour(ts) AS hour, avg(kwh) AS kwh
                    FROM ({MEASURED_READINGS}) GROUP BY ALL)
              GROUP BY ALL HAVING count(*) = 24 AND avg(kwh) > 0 ORDER BY account_id"""
    accounts = run_sql(sql, large).to_pandas()
    hourly_means = np.stack(accounts.means)
    shapes = hourly_means / hourly_means.mean(axis=1, keepdims=True)

    clustered = models.cluster_load_shapes(spark, large, target=str(tmp_path))
    result = clustered.orderBy("account_id").toArrow().to_pandas()
    centroids = np.stack(
        [shapes[result.cluster_id == n].mean(axis=0) for n in range(5)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert list(result.account_id) == list(accounts.account_id)
    assert list(result.centre_distance) == pytest.approx(distances.min(axis=1))
    assert (result.centre_distance**2).sum() <= (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum() / 2

    saved_centroids = (
        spark.read.parquet(f"{tmp_path}/data/*/*=*").orderBy("cluster_id").collect()
    )
    assert np.array([row.mean_shape for row in saved_centroids]) == pytest.approx(
        centroids
    )
    repartitioned = Tables(spark, large).readings.repartition(5)
    assert_same_rows(segment_accounts(repartitioned).accounts, clustered)


@pytest.mark.parametrize("accounts", [0, 1, 3])
def test_segmentation_handles_fewer_shapes_than_clusters(spark, accounts):
    hours = [datetime(2024, 1, 1, hour) for hour in range(24)]
    rows = [("f", str(n), ts, n + 1.0) for n in range(accounts) for ts in hours]
    segments = segment_accounts(make_df(spark, READINGS_SCHEMA, rows))
    assert to_multiset(segments.accounts) == to_multiset(
        (str(n), n + 1.0, 0, 0.0) for n in range(accounts)
    )


def test_sector_classifier_is_accurate_without_label_leakage(spark, large):
    result = models.classify_account_sector(spark, large)
    test_rows = result.where("account_role = 'test'").collect()
    assert len(test_rows) >= 20
    assert (
        np.mean([row.predicted_sector == row.known_sector for row in test_rows]) >= 0.7
    )

    tables = Tables(spark, large)
    is_holdout = F.col("account_id").rlike("[01]$")
    relabelled = get_account_sectors(
        tables.customers, tables["industry_codes"]
    ).withColumn(
        "major_sector", F.concat("major_sector", F.when(is_holdout, "?").otherwise(""))
    )
    rerun_result = classify_sectors(
        tables.readings.repartition(3), relabelled, tables.calendar, is_holdout
    )
    assert_same_rows(rerun_result.drop("known_sector"), result.drop("known_sector"))


@pytest.mark.parametrize(("labels", "predicted"), [("XY", None), ("X", "X")])
def test_sector_classifier_handles_zero_or_one_training_label(spark, labels, predicted):
    readings = make_df(
        spark,
        READINGS_SCHEMA,
        [("f", account_id, datetime(2024, 1, 1), 0.0) for account_id in "AB"],
    )
    sectors = make_df(
        spark, "account_id string, major_sector string", [("A", s) for s in labels]
    )
    result = classify_sectors(readings, sectors, make_calendar(spark), F.lit(False))
    assert to_multiset(result.select("predicted_sector")) == {(predicted,): 2}


def test_only_injected_faults_are_flagged_as_anomalies(spark):
    rng = np.random.default_rng(1)
    curve = 2 + np.sin(np.arange(96) * np.pi / 48)
    faults = {
        9: 0 * curve,
        11: 0.3 * curve,
        16: 3 * curve,
        24: curve[::-1],
        25: 0 * curve + 2,
    }
    rows = []
    for day in range(1, 32):
        baseline = curve * (
            0.4 if date(2024, 1, day).weekday() >= 5 or day == 15 else 1
        )
        noise = 1 if day == 25 else rng.normal(1, 0.1, 96)
        values = (faults.get(day, baseline) * noise)[: 60 if day == 30 else 96]
        start = datetime(2024, 1, day)
        rows += [
            ("f", "A", start + timedelta(minutes=15 * n), kwh)
            for n, kwh in enumerate(values)
        ]
    scored_days = score_days(
        make_df(spark, READINGS_SCHEMA, rows), make_calendar(spark, date(2024, 1, 15))
    )
    anomalies = scored_days.where("is_abnormal").orderBy("account_rank").collect()
    ranked = [(row.read_day.day, row.symptom) for row in anomalies]
    assert ranked == [
        (9, "dead"),
        (25, "stuck"),
        (11, "low"),
        (16, "high"),
        (24, "reshaped"),
    ]


def test_single_day_account_is_scored_against_population_baseline(spark):
    rng = np.random.default_rng(2)
    curve = 2 + 1.5 * np.sin(np.arange(96) * np.pi / 48)
    loads = {str(n): (n + 1) * curve for n in range(20)} | {"upside down": curve[::-1]}
    timestamps = [
        datetime(2024, 1, 2) + timedelta(minutes=15 * slot) for slot in range(96)
    ]
    rows = [("f", "no numbers", timestamps[0], None)]
    for account_id, load in loads.items():
        rows += [
            ("f", account_id, *point)
            for point in zip(timestamps, load * rng.normal(1, 0.1, 96))
        ]
    scored_days = score_days(
        make_df(spark, READINGS_SCHEMA, rows), make_calendar(spark)
    ).collect()
    assert len(scored_days) == 22
    symptoms_by_account = {
        row.account_id: row.symptom for row in scored_days if row.symptom
    }
    assert symptoms_by_account == {
        "upside down": "reshaped",
        "no numbers": "unscorable",
    }


def test_anomaly_detection_covers_every_day_and_matches_known_faults(spark, large):
    scored_days = models.detect_abnormal_days(spark, large).collect()
    account_days = (
        Tables(spark, large).readings.select("account_id", F.to_date("ts")).distinct()
    )
    assert to_multiset(row[:2] for row in scored_days) == to_multiset(account_days)
    assert all((row.score is None) == (row.hours_read == 0) for row in scored_days)

    anomalies = {
        (row.account_id, row.read_day) for row in scored_days if row.is_abnormal
    }
    faults = {
        (row.account_id, row.ts.date())
        for row in spike_readings(spark, large).collect()
    }
    flatline_detected = []
    for run in flatline_runs(spark, large).collect():
        run_days = {
            (run.account_id, run.run_start.date()),
            (run.account_id, run.run_end.date()),
        }
        faults |= run_days
        if run.run_length >= 6 * 4:
            flatline_detected.append(bool(run_days & anomalies))
    assert len(anomalies) >= 10 and len(flatline_detected) >= 10
    assert np.mean([day in faults for day in anomalies]) >= 0.75
    assert np.mean(flatline_detected) >= 0.95


def test_address_repair_uses_highest_priority_match(spark):
    valid_addresses = [
        "1 ELM ST, TOWN CA 90001",
        "2 OAK ST, TOWN CA 90222",
        "3 OAK ST, TOWN CA 90222",
    ]
    valid_addresses += [
        "4 OAK ST UNIT 1-B, TOWN CA 90001-1234",
        "5 ASH ST, TOWN CA 90222",
    ]
    expected_repairs = {
        "9 oak st, town ca 90001-7": ("90001", "written_zip"),
        "9 OAK ST, TOWN CA 90001 (ASK CARETAKER)": ("90001", "written_zip"),
        "9 OAK ST, TOWN CA 99001": ("90001", "mistyped_zip"),
        "4 OAK ST,  TOWN  CA": ("90001", "same_site"),
        "9 ELM ST, TOWN CA 77777": ("90001", "same_street"),
        "9 NEW RD, TOWN CA": ("90222", "same_city"),
        "1 ELM ST, TOWN NV 90001": (None, "out_of_state"),
        "9 NEW RD, HAMLET CA": (None, "no_evidence"),
        None: (None, "no_evidence"),
    }
    customers = [("A", address) for address in [*valid_addresses, *expected_repairs]]
    zips = [("90001", "ONE"), ("90001", "One"), ("90222", "Two"), (None, "One")]
    repaired = repair_addresses(
        make_df(spark, "account_id string, service_address string", customers),
        make_df(spark, "zip string, county string", zips),
    ).collect()
    assert {
        row.service_address: (row.inferred_zip, row.method) for row in repaired
    } == expected_repairs
    assert {row.inferred_county for row in repaired} == {"One", "Two", None}
    assert [(r.support, r.confidence) for r in repaired if r.method == "same_city"] == [
        (5, 0.6)
    ]
    assert {r.support for r in repaired if r.method == "written_zip"} == {2}


def test_address_repair_infers_county_when_zip_is_missing(spark):
    tables = Tables(spark, table_folder("sf0.1"))
    customers = tables.customers.withColumn("true_zip", zip_of("service_address"))
    is_holdout = hash_bucket("service_address", 10) == 0
    address_without_zip = F.regexp_replace(
        "service_address", r" CA \d{5}(-\d{4})?$", " CA"
    )
    masked_customers = customers.withColumn(
        "service_address",
        F.when(is_holdout, address_without_zip).otherwise(F.col("service_address")),
    )
    counties_by_zip = defaultdict(set)
    for row in tables["zip_areas"].collect():
        counties_by_zip[row.zip].add(row.county)
    repaired = repair_addresses(masked_customers, tables["zip_areas"])
    rows = repaired.join(masked_customers, ["account_id", "service_address"]).collect()
    matches = [
        r.inferred_county in counties_by_zip[r.true_zip]
        for r in rows
        if r.true_zip in counties_by_zip
    ]
    assert len(matches) > 500
    assert np.mean(matches) > 0.9
