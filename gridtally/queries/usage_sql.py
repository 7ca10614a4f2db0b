"""DuckDB SQL for the queries in ``usage``."""

from gridtally.queries.customers_sql import ACCOUNT_SECTORS, ENRICHED_CUSTOMERS
from gridtally.queries.estimates_sql import FILLED_READINGS
from gridtally.queries.gaps_sql import CALENDAR
from gridtally.queries.quality_sql import QUARTER_HOUR
from gridtally.queries.readings_sql import HAS_ACCOUNT, MEASURED_READINGS, day, number

_DATED_USAGE = f"""
SELECT account_id, {day("read_date")} AS read_day, {number("kwh")} AS kwh, status
FROM archived_readings WHERE {HAS_ACCOUNT} AND read_day IS NOT NULL
"""

USAGE_MONTHS = f"""
SELECT account_id, read_day, strftime(read_day, '%y%m') AS year_month, kwh FROM ({_DATED_USAGE})
"""

ESTIMATED_KWH = f"""
SELECT *, if(status LIKE '%Y%', kwh, NULL) AS estimated_kwh FROM ({_DATED_USAGE})
"""

COUNTED_MONTHLY_USAGE = f"""
SELECT account_id, strftime(read_day, '%y%m') AS year_month, sum(kwh) AS sum_kwh,
       sum(kwh) FILTER (status LIKE '%Y%') AS sum_extrapolated_value, count(*) AS readings
FROM ({_DATED_USAGE}) GROUP BY ALL
"""

MONTHLY_USAGE = f"SELECT * EXCLUDE (readings) FROM ({COUNTED_MONTHLY_USAGE})"


def build_monthly_usage_sql(readings_sql: str) -> str:
    """Build SQL that aggregates status-flagged readings into monthly usage per account."""
    return f"""
    SELECT account_id, strftime(ts, '%y%m') AS year_month, sum(kwh) AS sum_kwh,
           sum(kwh) FILTER (status = 'Y') AS sum_extrapolated_value, count(*) AS readings
    FROM ({readings_sql}) GROUP BY ALL"""


FILLED_MONTHLY_USAGE = build_monthly_usage_sql(FILLED_READINGS)

ROLLING_USAGE = f"""
WITH days AS (
    SELECT account_id, ts::DATE AS read_day, sum(kwh) AS day_kwh,
           sum(kwh) FILTER (status = 'Y') AS estimated_kwh
    FROM ({FILLED_READINGS}) GROUP BY ALL)
SELECT d.*, avg(e.day_kwh) FILTER (e.read_day >= d.read_day - 6) AS week_mean_kwh,
       sum(e.day_kwh) FILTER (e.read_day >= date_trunc('month', d.read_day)) AS month_to_date_kwh
FROM days d JOIN days e ON e.account_id = d.account_id AND e.read_day <= d.read_day
GROUP BY ALL
"""

SECTOR_READINGS = (
    f"FROM ({MEASURED_READINGS}) JOIN ({ACCOUNT_SECTORS}) USING (account_id)"
)

SECTOR_PROFILES = f"""
SELECT major_sector, day_class, (hour(ts) * 4 + minute(ts) // 15)::INT AS slot_of_day,
       count(*) AS readings, count(DISTINCT account_id) AS accounts, avg(kwh) AS mean_kwh,
       stddev_samp(kwh) AS stddev_kwh
FROM ({SECTOR_READINGS}) JOIN ({CALENDAR}) ON calendar_date = ts::DATE
GROUP BY ALL
"""

MONTHLY_PEAKS = f"""
SELECT account_id, strftime(slot, '%y%m') AS year_month, slot AS peak_start, 4 * kwh AS peak_kw,
       count(*) OVER w AS quarter_hours, if(kwh > 0, avg(kwh) OVER w / kwh, NULL) AS load_factor,
       max(reported) OVER w AS max_reported_peak
FROM (SELECT account_id, {QUARTER_HOUR} AS slot, sum(kwh) AS kwh, max(peak_kwh) AS reported
      FROM ({MEASURED_READINGS}) GROUP BY ALL)
WINDOW w AS (PARTITION BY account_id, year_month)
QUALIFY row_number() OVER (w ORDER BY round(kwh, 6) DESC, slot) = 1
"""

PEAK_SHARES = f"""
WITH loads AS (
    SELECT service_area, strftime(ts, '%y%m') AS year_month, account_id,
           {QUARTER_HOUR} AS peak_start, sum(kwh) AS account_kwh
    FROM ({MEASURED_READINGS})
    JOIN (SELECT DISTINCT account_id, electric_utility_service_area AS service_area
          FROM ({ENRICHED_CUSTOMERS}) WHERE service_area IS NOT NULL) USING (account_id)
    GROUP BY ALL),
peaks AS (
    FROM (SELECT service_area, year_month, peak_start, sum(account_kwh) AS area_kwh
          FROM loads GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY service_area, year_month
                               ORDER BY round(area_kwh, 6) DESC, peak_start) = 1)
SELECT service_area, year_month, account_id, peak_start, area_kwh, account_kwh,
       if(area_kwh > 0, account_kwh / area_kwh, NULL) AS peak_share
FROM loads JOIN peaks USING (service_area, year_month, peak_start)
"""
