"""DuckDB SQL for the queries in ``incremental``, each written as a full recomputation."""

from gridtally.queries.estimates_sql import ESTIMATES
from gridtally.queries.gaps_sql import FILE_ACCOUNT_KEYS
from gridtally.queries.readings_sql import (
    HAS_ACCOUNT,
    TIMESTAMP,
    VALID_READINGS,
    number,
)

LATEST_READINGS = f"""
SELECT account_id, ts, kwh, peak_kwh, source_file, received_at FROM ({VALID_READINGS})
QUALIFY row_number() OVER (
    PARTITION BY account_id, ts
    ORDER BY received_at DESC, kwh DESC NULLS LAST, peak_kwh DESC NULLS LAST, source_file DESC) = 1
"""

CURRENT_MONTHLY_USAGE = f"""
SELECT account_id, strftime(ts, '%y%m') AS year_month, count(*) AS readings, sum(kwh) AS sum_kwh,
       max(received_at) AS last_received_at
FROM ({LATEST_READINGS}) GROUP BY ALL
"""

ESTIMATE_CHANGES = f"""
WITH early AS (FROM meter_readings WHERE received_at < TIMESTAMP '2024-02-01 00:00:00'),
a AS (WITH meter_readings AS (FROM early) {ESTIMATES}),
b AS ({ESTIMATES})
SELECT {FILE_ACCOUNT_KEYS}, ts,
       CASE WHEN b.ts IS NULL THEN 'withdrawn' WHEN a.ts IS NULL THEN 'added' ELSE 'revised' END
           AS change_kind,
       a.kwh AS old_kwh, a.n_donors AS old_donors, b.kwh AS new_kwh, b.n_donors AS new_donors
FROM a FULL JOIN b USING ({FILE_ACCOUNT_KEYS}, ts)
WHERE a.n_donors IS DISTINCT FROM b.n_donors
"""

ARCHIVE_CONTROL_TOTALS = f"""
SELECT strftime(ts, '%y%m') AS year_month, count(*) AS readings,
       count(*) FILTER (status LIKE '%Y%') AS estimated_rows,
       count(DISTINCT account_id) AS accounts, sum({number("kwh")}) AS sum_kwh,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, {TIMESTAMP} AS ts FROM archived_readings)
WHERE {HAS_ACCOUNT} AND ts IS NOT NULL
GROUP BY ALL
"""

CUSTOMER_MASTER = f"""
SELECT account_id, service_address, naics, feed, extract_date,
       min(extract_date) OVER (PARTITION BY account_id) AS first_extract_date
FROM customer_accounts WHERE {HAS_ACCOUNT}
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY extract_date DESC, service_address DESC NULLS LAST, naics DESC NULLS LAST, feed DESC
) = 1
"""

CUSTOMER_VERSIONS = f"""
WITH kept AS (
    FROM customer_accounts WHERE {HAS_ACCOUNT}
    QUALIFY row_number() OVER (PARTITION BY account_id, extract_date
                               ORDER BY service_address DESC NULLS LAST, naics DESC NULLS LAST) = 1
),
changes AS (
    FROM kept WINDOW w AS (PARTITION BY account_id ORDER BY extract_date)
    QUALIFY row_number() OVER w = 1 OR naics IS DISTINCT FROM lag(naics) OVER w
         OR service_address IS DISTINCT FROM lag(service_address) OVER w)
SELECT account_id, row_number() OVER v::INT AS version_no, service_address, naics,
       extract_date AS valid_from, lead(extract_date) OVER v AS valid_to
FROM changes WINDOW v AS (PARTITION BY account_id ORDER BY extract_date)
"""
