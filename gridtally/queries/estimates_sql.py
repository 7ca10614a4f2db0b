"""DuckDB SQL for the queries in ``estimates``."""

from gridtally.queries.gaps_sql import (
    DONOR_DAYS,
    DONOR_TIMES,
    GAPS,
    MISSING_SLOTS,
    FILE_ACCOUNT_KEYS,
    build_gaps_sql,
    slots_in,
)
from gridtally.queries.readings_sql import (
    OBSERVED_ROWS,
    TYPED_READINGS,
    VALID_READINGS,
    number,
)


def build_estimates_sql(slots_sql: str, keys: str = FILE_ACCOUNT_KEYS) -> str:
    """Build SQL that adds day_class, kwh and n_donors to distinct slots."""
    return f"""
    SELECT wanted.* EXCLUDE (donor_ts), avg(value) AS kwh, count(value) AS n_donors
    FROM (SELECT s.*, day_class, donor_day + ts::TIME AS donor_ts
          FROM ({slots_sql}) s JOIN ({DONOR_DAYS}) ON calendar_date = ts::DATE) wanted
    LEFT JOIN (SELECT {keys}, ts AS donor_ts, kwh AS value FROM ({VALID_READINGS}))
         USING ({keys}, donor_ts)
    GROUP BY ALL"""


ESTIMATES = build_estimates_sql(MISSING_SLOTS)

_DONOR_READINGS = f"""
({DONOR_TIMES}) LEFT JOIN (SELECT {FILE_ACCOUNT_KEYS}, ts AS donor_ts, kwh FROM ({VALID_READINGS}))
USING ({FILE_ACCOUNT_KEYS}, donor_ts)
"""

DONOR_SUMS = f"""
SELECT {FILE_ACCOUNT_KEYS}, ts, donor_ts, count(kwh) AS donor_readings, sum(kwh) AS donor_sum
FROM {_DONOR_READINGS} GROUP BY ALL
"""

ESTIMATE_LINEAGE = f"""
SELECT {FILE_ACCOUNT_KEYS}, ts, donor_rank, donor_ts, count(kwh) AS donor_readings, avg(kwh) AS donor_kwh
FROM {_DONOR_READINGS} GROUP BY ALL
"""

ESTIMATED_READINGS = f"""
SELECT {FILE_ACCOUNT_KEYS}, ts, kwh, 0::DOUBLE AS peak_kwh, 'Y' AS status FROM ({ESTIMATES})
"""

FILLED_READINGS = (
    f"SELECT *, 'N' AS status FROM ({TYPED_READINGS}) UNION ALL {ESTIMATED_READINGS}"
)

CURATED_ROWS = f"""
SELECT * REPLACE ({number("kwh")} AS kwh, {number("peak_kwh")} AS peak_kwh) FROM ({OBSERVED_ROWS})
UNION ALL
SELECT {FILE_ACCOUNT_KEYS}, strftime(ts, '%m/%d/%y'), strftime(ts, '%H:%M:%S'), kwh, peak_kwh, status
FROM ({ESTIMATED_READINGS})
"""

REDUNDANT_ESTIMATES = f"""
SELECT e.source_file, account_id, ts, max(e.kwh) AS estimated_kwh, count(*) AS observed_readings,
       avg(r.kwh) AS observed_kwh
FROM ({ESTIMATES}) e JOIN ({VALID_READINGS}) r USING (account_id, ts)
WHERE r.kwh IS NOT NULL GROUP BY ALL
"""

_POOLED_SLOTS = f"""
SELECT account_id, ts FROM ({slots_in(build_gaps_sql("account_id"))}) WHERE gap_seconds <= 168 * 3600
"""

POOLED_ESTIMATES = f"""
SELECT * EXCLUDE (day_class) FROM ({build_estimates_sql(_POOLED_SLOTS, "account_id")})
"""

_BLANKS = f"""
SELECT {FILE_ACCOUNT_KEYS}, ts, count(*) AS blank_rows FROM ({VALID_READINGS})
GROUP BY ALL HAVING count(kwh) = 0
"""

BLANK_ESTIMATES = f"SELECT * EXCLUDE (day_class) FROM ({build_estimates_sql(_BLANKS)})"

INTERPOLATED_SLOTS = f"""
WITH means AS (SELECT {FILE_ACCOUNT_KEYS}, ts, avg(kwh) FROM ({VALID_READINGS}) GROUP BY ALL)
SELECT {FILE_ACCOUNT_KEYS}, ts, a + (b - a) * date_diff('second', gap_start, ts) / gap_seconds AS kwh
FROM ({slots_in(GAPS)})
JOIN means AS starts({FILE_ACCOUNT_KEYS}, gap_start, a) USING ({FILE_ACCOUNT_KEYS}, gap_start)
JOIN means AS ends({FILE_ACCOUNT_KEYS}, gap_end, b) USING ({FILE_ACCOUNT_KEYS}, gap_end)
WHERE gap_seconds <= 7200
"""
