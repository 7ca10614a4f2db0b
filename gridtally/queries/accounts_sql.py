"""DuckDB reference SQL for the queries in ``accounts`` that have exact, deterministic results."""

from gridtally.queries.readings_sql import HAS_ACCOUNT

HEAVY_ACCOUNTS = f"""
SELECT account_id, count(*) AS account_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM meter_readings WHERE {HAS_ACCOUNT}
GROUP BY account_id QUALIFY account_rows * 100 >= total_rows
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE sites AS (
    SELECT DISTINCT account_id,
           if(regexp_matches(service_address, '[0-9]'),
              upper(regexp_replace(trim(service_address, ' '), ' +', ' ', 'g')), NULL) AS address
    FROM customer_accounts WHERE {HAS_ACCOUNT}),
reach AS (
    SELECT account_id, account_id AS other FROM sites
    UNION
    SELECT reach.account_id, b.account_id
    FROM reach JOIN sites a ON a.account_id = other JOIN sites b USING (address))
SELECT account_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""
