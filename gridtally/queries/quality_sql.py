"""DuckDB SQL for the queries in ``quality``."""

from gridtally.queries.estimates_sql import build_estimates_sql
from gridtally.queries.gaps_sql import FILE_ACCOUNT_KEYS
from gridtally.queries.readings_sql import MEASURED_READINGS, VALID_READINGS

QUARTER_HOUR = "time_bucket(INTERVAL 15 MINUTE, ts)"
_FEED = "if(source_file LIKE '%/%', split_part(source_file, '/', 1), '')"

FILE_SCORECARD = f"""
WITH readings AS (
    SELECT *, max(ts) OVER (PARTITION BY {FILE_ACCOUNT_KEYS} ORDER BY received_at
                            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS latest_before,
           row_number() OVER (PARTITION BY {FILE_ACCOUNT_KEYS}, ts) AS copy
    FROM ({VALID_READINGS}))
SELECT source_file, total_rows, total_rows - count(ts) AS invalid_rows,
       count(DISTINCT account_id) AS accounts, count(ts) - count(kwh) AS no_kwh_rows,
       count(*) FILTER (kwh < 0) AS negative_rows, count(*) FILTER (copy > 1) AS surplus_rows,
       count(*) FILTER (ts <> {QUARTER_HOUR}) AS off_grid_rows,
       count(*) FILTER (latest_before > ts) AS out_of_order_rows
FROM (SELECT source_file, count(*) AS total_rows FROM meter_readings GROUP BY ALL)
LEFT JOIN readings USING (source_file)
GROUP BY source_file, total_rows
"""

DAILY_COMPLETENESS = f"""
WITH readings AS (SELECT *, ts::DATE AS read_day FROM ({VALID_READINGS})),
days AS (
    SELECT account_id,
           unnest(generate_series(min(read_day), max(read_day), INTERVAL 1 DAY))::DATE AS read_day
    FROM readings GROUP BY account_id)
SELECT account_id, read_day, count(ts) AS readings,
       count(DISTINCT {QUARTER_HOUR}) FILTER (kwh IS NOT NULL)::INT AS quarter_hours,
       quarter_hours / 96 AS completeness
FROM days LEFT JOIN readings USING (account_id, read_day)
GROUP BY account_id, read_day
"""

CONFLICTS = f"""
SELECT account_id, ts, count(*) AS readings, count(DISTINCT kwh) AS distinct_values,
       count(DISTINCT source_file) AS source_files, min(kwh) AS min_kwh, max(kwh) AS max_kwh
FROM ({MEASURED_READINGS}) GROUP BY ALL HAVING distinct_values > 1
"""

FLATLINE_RUNS = f"""
WITH points AS (SELECT account_id, ts, max(kwh) AS kwh FROM ({VALID_READINGS}) GROUP BY ALL),
marked AS (
    SELECT *, if(kwh = lag(kwh) OVER w AND ts < lag(ts) OVER w + INTERVAL 20 MINUTE, 0, 1) AS starts
    FROM points WINDOW w AS (PARTITION BY account_id ORDER BY ts))
SELECT account_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS run_length, kwh
FROM (SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY ts) AS run FROM marked)
GROUP BY account_id, run, kwh HAVING run_length >= 8
"""

_READINGS_WITH_ESTIMATES = f"""
SELECT {FILE_ACCOUNT_KEYS}, ts, r.kwh, e.kwh AS expected_kwh, n_donors, day_class
FROM ({MEASURED_READINGS}) r
JOIN ({build_estimates_sql(f"SELECT DISTINCT {FILE_ACCOUNT_KEYS}, ts FROM ({VALID_READINGS})")}) e
USING ({FILE_ACCOUNT_KEYS}, ts)
"""

SPIKES = f"""
SELECT * EXCLUDE (day_class) FROM ({_READINGS_WITH_ESTIMATES})
WHERE n_donors >= 2 AND expected_kwh > 0 AND kwh > 5 * expected_kwh * (1 + 1e-12)
"""

BACKTEST = f"""
SELECT day_class, hour(ts)::INT AS hour_of_day, count(*) AS cases, avg(kwh) AS mean_kwh,
       avg(expected_kwh) AS mean_estimate, avg(abs(expected_kwh - kwh)) AS mean_abs_error,
       sqrt(avg((expected_kwh - kwh) ^ 2)) AS rms_error
FROM ({_READINGS_WITH_ESTIMATES}) WHERE n_donors > 0 GROUP BY ALL
"""

FEED_OUTAGES = f"""
WITH heard AS (
    SELECT DISTINCT {_FEED} AS feed, account_id, {QUARTER_HOUR} AS slot, true AS present
    FROM ({VALID_READINGS})),
expected AS (
    SELECT feed, account_id,
           unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot
    FROM heard GROUP BY feed, account_id),
down AS (
    SELECT feed, slot, count(*) - count(present) AS silent
    FROM expected LEFT JOIN heard USING (feed, account_id, slot)
    GROUP BY feed, slot HAVING silent >= 2 AND 5 * silent >= 4 * count(*))
SELECT feed, min(slot) AS outage_start, max(slot) + INTERVAL 15 MINUTE AS outage_end,
       max(silent) AS max_silent, sum(silent)::BIGINT AS lost_readings
FROM (SELECT *, epoch(slot) - 900 * row_number() OVER (PARTITION BY feed ORDER BY slot) AS run
      FROM down)
GROUP BY feed, run
"""

DELIVERY_LATENCY = f"""
SELECT feed, ts::DATE AS read_day, count(*) AS readings,
       count(*) FILTER (delay > 172800) AS late_readings,
       list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS median_seconds,
       list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM (SELECT {_FEED} AS feed, account_id, ts,
             floor(date_diff('microsecond', ts, min(received_at)) / 1e6)::BIGINT AS delay
      FROM ({VALID_READINGS}) GROUP BY feed, account_id, ts)
GROUP BY feed, read_day
"""

DATED_LOG_ENTRIES = """
SELECT *, try_strptime(run_time, '%m/%d/%Y %I:%M:%S %p') AS run_at
FROM audit_log
WHERE source_file IS NOT NULL AND run_at IS NOT NULL AND regexp_full_match(
    run_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M')
"""

COUNT_CHANGES = f"""
SELECT source_file, run_at, lag(run_at) OVER w AS previous_run_at, n AS rows_read,
       lag(n) OVER w AS previous_rows, n - previous_rows AS row_change
FROM (SELECT source_file, run_at, max(rows_read::BIGINT) AS n FROM ({DATED_LOG_ENTRIES})
      WHERE regexp_full_match(rows_read, '[0-9]{{1,18}}') GROUP BY ALL)
WINDOW w AS (PARTITION BY source_file ORDER BY run_at)
QUALIFY row_change <> 0
"""
