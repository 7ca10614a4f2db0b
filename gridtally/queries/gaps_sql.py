"""DuckDB SQL for the queries in ``gaps``."""

from gridtally.queries.readings_sql import VALID_READINGS, day

FILE_ACCOUNT_KEYS = "source_file, account_id"

HOLIDAYS = f"""
SELECT DISTINCT coalesce(
    {day("holiday_date")},
    CASE WHEN regexp_full_match(trim(holiday_date, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(trim(holiday_date, ' ') AS DATE) END) AS holiday
FROM holiday_calendar
WHERE holiday IS NOT NULL
"""

CALENDAR = f"""
WITH holidays AS ({HOLIDAYS}),
days AS (
    SELECT range::DATE AS d, isodow(range) >= 6 AS is_weekend,
           range::DATE IN (FROM holidays) AS is_holiday
    FROM range(DATE '1999-11-01', DATE '2100-01-01', INTERVAL 1 DAY)),
weekdays AS (
    SELECT d, if(lag(is_holiday) OVER w, lag(d, 2) OVER w, lag(d) OVER w) AS donor
    FROM days WHERE NOT is_weekend WINDOW w AS (ORDER BY d)),
weekends AS (
    SELECT d, list_reverse_sort(list(d) FILTER (is_weekend)
                  OVER (ORDER BY d ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING))[:3] AS donors
    FROM days),
stand_ins AS (
    SELECT d, list(coalesce(earliest, w) ORDER BY w DESC) AS donors
    FROM (SELECT d, w, (SELECT min(holiday) FROM holidays WHERE w < holiday AND holiday < d)
          FROM (SELECT d, unnest(donors) AS w FROM weekends WHERE d IN (FROM holidays))
         ) AS t(d, w, earliest)
    GROUP BY d)
SELECT days.d AS calendar_date,
       CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'weekday' END
           AS day_class,
       CASE WHEN is_holiday THEN stand_ins.donors WHEN is_weekend THEN weekends.donors
            ELSE [a.donor, b.donor, c.donor] END AS donors
FROM days
JOIN weekends ON weekends.d = days.d
LEFT JOIN stand_ins ON stand_ins.d = days.d
LEFT JOIN weekdays a ON a.d = days.d
LEFT JOIN weekdays b ON b.d = a.donor
LEFT JOIN weekdays c ON c.d = b.donor
WHERE days.d >= DATE '2000-01-01'
"""

DONOR_DAYS = f"""
SELECT calendar_date, day_class, donor_day, min(donor_rank)::INT AS donor_rank
FROM (SELECT *, unnest(donors) AS donor_day, unnest([1, 2, 3]) AS donor_rank FROM ({CALENDAR}))
GROUP BY ALL
"""

READINGS_CALENDAR = f"""
SELECT calendar_date, day_class, donors[1] AS donor_1, donors[2] AS donor_2, donors[3] AS donor_3
FROM ({CALENDAR})
JOIN (SELECT min(ts)::DATE AS first_day, max(ts)::DATE AS last_day FROM ({VALID_READINGS}))
  ON calendar_date BETWEEN first_day AND last_day
"""


def _build_donor_days_sql(day_class: str) -> str:
    return f"SELECT * EXCLUDE (day_class) FROM ({READINGS_CALENDAR}) WHERE day_class = '{day_class}'"


DAY_CLASSES = f"SELECT calendar_date, day_class FROM ({READINGS_CALENDAR})"
WEEKDAY_DONORS = _build_donor_days_sql("weekday")
WEEKEND_DONORS = _build_donor_days_sql("weekend")
HOLIDAY_DONORS = _build_donor_days_sql("holiday")


def build_gaps_sql(keys: str) -> str:
    """Build SQL that detects gaps between readings, partitioned by ``keys``."""
    return f"""
    SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds,
           (gap_seconds - 1200) // 900 + 1 AS missing_slots
    FROM (SELECT {keys}, ts AS gap_start, lead(ts) OVER (PARTITION BY {keys} ORDER BY ts) AS gap_end
          FROM ({VALID_READINGS}))
    WHERE gap_seconds >= 1200"""


def slots_in(gaps_sql: str) -> str:
    """Build SQL that explodes each gap into 15-minute slots, adding a ``ts`` column."""
    return f"""
    SELECT *, unnest(generate_series(gap_start, gap_end - INTERVAL 20 MINUTE, INTERVAL 15 MINUTE))
              + INTERVAL 15 MINUTE AS ts
    FROM ({gaps_sql})"""


GAPS = build_gaps_sql(FILE_ACCOUNT_KEYS)

MISSING_SLOTS = f"SELECT {FILE_ACCOUNT_KEYS}, ts FROM ({slots_in(GAPS)})"

DONOR_TIMES = f"""
SELECT {FILE_ACCOUNT_KEYS}, ts, day_class, donor_rank, donor_day + ts::TIME AS donor_ts
FROM ({MISSING_SLOTS}) JOIN ({DONOR_DAYS}) ON calendar_date = ts::DATE
"""
