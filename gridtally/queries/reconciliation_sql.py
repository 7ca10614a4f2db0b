"""DuckDB SQL for the queries in ``reconciliation``."""

from gridtally.queries.customers_sql import ENRICHED_CUSTOMERS
from gridtally.queries.filings_sql import FILING_TOTALS
from gridtally.queries.usage_sql import COUNTED_MONTHLY_USAGE, MONTHLY_USAGE

_MONTH = "year_month = q_yearmonth"
_INDUSTRY = "naics_cis = naics"
_COUNTY = "fips_county = county_code"


def build_usage_report_sql(usage_sql: str) -> str:
    """Build the usage report SQL by joining enriched customers to a monthly usage query."""
    return f"""
    SELECT account_id, naics_cis, zip, service_address, sum_kwh, fips_county, naics_description,
           major_sector, naics_category, electric_utility_service_area, naics_ab1, year_month,
           sum_extrapolated_value, county
    FROM ({ENRICHED_CUSTOMERS}) JOIN ({usage_sql}) USING (account_id)"""


def build_reconciliation_sql(
    report_sql: str, on: str = f"{_MONTH} AND {_INDUSTRY} AND {_COUNTY}"
) -> str:
    """Build SQL that joins a usage report to the filing totals."""
    return f"SELECT * FROM ({report_sql}) JOIN ({FILING_TOTALS}) ON {on}"


CUSTOMER_USAGE = (
    f"FROM ({ENRICHED_CUSTOMERS}) JOIN ({COUNTED_MONTHLY_USAGE}) USING (account_id)"
)
ACCOUNT_USAGE = build_usage_report_sql(MONTHLY_USAGE)
RECONCILIATION = build_reconciliation_sql(ACCOUNT_USAGE)
BY_MONTH_INDUSTRY = build_reconciliation_sql(ACCOUNT_USAGE, f"{_MONTH} AND {_INDUSTRY}")
BY_INDUSTRY_COUNTY = build_reconciliation_sql(
    ACCOUNT_USAGE, f"{_INDUSTRY} AND {_COUNTY}"
)
BY_COUNTY_MONTH = build_reconciliation_sql(ACCOUNT_USAGE, f"{_COUNTY} AND {_MONTH}")

VARIANCE = f"""
WITH metered AS (
    SELECT year_month, naics_cis AS naics, fips_county AS county_code, count(*) AS n,
           sum(sum_kwh) AS metered_kwh, sum(sum_extrapolated_value) AS estimated_kwh
    FROM (SELECT DISTINCT ON (account_id, year_month, naics_cis, fips_county) *
          FROM ({ACCOUNT_USAGE}))
    GROUP BY ALL),
filed AS (SELECT *, q_yearmonth AS year_month FROM ({FILING_TOTALS}))
SELECT year_month, naics, county_code,
       CASE WHEN n IS NULL THEN 'filed_only' WHEN q_yearmonth IS NULL THEN 'metered_only'
            ELSE 'both' END AS presence,
       coalesce(n, 0) AS accounts, metered_kwh, estimated_kwh, sum_qfer_kwh AS filed_kwh,
       filed_kwh - metered_kwh AS difference_kwh,
       if(filed_kwh > 0, metered_kwh / filed_kwh, NULL) AS coverage
FROM metered FULL JOIN filed USING (year_month, naics, county_code)
WHERE naics IS NOT NULL AND county_code IS NOT NULL
"""

USAGE_OUTCOMES = f"""
SELECT year_month, outcome, count(*) AS accounts, sum(sum_kwh) AS sum_kwh
FROM (SELECT *, CASE
          WHEN EXISTS (FROM ({RECONCILIATION}) r
                       WHERE r.account_id = u.account_id AND r.year_month = u.year_month)
              THEN 'reconciled'
          WHEN account_id IN (SELECT account_id FROM ({ENRICHED_CUSTOMERS})) THEN 'not_filed'
          WHEN account_id IN (SELECT account_id FROM customer_accounts) THEN 'not_enriched'
          ELSE 'no_customer' END AS outcome
      FROM ({MONTHLY_USAGE}) u)
GROUP BY ALL
"""

DOUBLE_COUNTED = f"""
WITH matched AS (
    SELECT account_id, count(*) AS customer_rows
    FROM (SELECT *, naics AS naics_cis FROM customer_accounts)
    SEMI JOIN ({ENRICHED_CUSTOMERS}) USING (account_id, service_address, naics_cis)
    GROUP BY ALL)
SELECT account_id, year_month, count(*) AS report_rows, customer_rows, max(sum_kwh) AS sum_kwh,
       max(sum_kwh) * (count(*) - 1) AS excess_kwh
FROM ({ACCOUNT_USAGE}) JOIN matched USING (account_id)
GROUP BY ALL HAVING report_rows > 1
"""

ALLOCATED_TOTALS = f"""
SELECT year_month, naics, county_code, account_id, sum_kwh,
       sum_kwh / sum(sum_kwh) OVER (PARTITION BY year_month, naics, county_code) AS usage_share,
       usage_share * sum_qfer_kwh AS allocated_kwh
FROM (SELECT DISTINCT ON (account_id, year_month, naics, county_code) * FROM ({RECONCILIATION}))
WHERE sum_kwh > 0 AND sum_qfer_kwh IS NOT NULL
"""


def _build_rollup_level_sql(*columns: str) -> str:
    column_list = "".join(f"{column}, " for column in columns)
    return f"""
    SELECT {len(columns)} AS detail_level, {column_list}count(DISTINCT account_id) AS accounts,
           sum(sum_kwh) AS sum_kwh, sum(sum_extrapolated_value) AS estimated_kwh
    FROM (SELECT DISTINCT ON ({column_list}account_id, year_month) * FROM report)
    GROUP BY {", ".join(columns) or "()"}"""


USAGE_ROLLUP = f"""
WITH report AS ({ACCOUNT_USAGE})
SELECT *, if(sum_kwh > 0, coalesce(estimated_kwh, 0) / sum_kwh, NULL) AS estimated_share
FROM ({_build_rollup_level_sql("year_month", "county", "major_sector")}
      UNION ALL BY NAME {_build_rollup_level_sql("year_month", "county")}
      UNION ALL BY NAME {_build_rollup_level_sql("year_month")}
      UNION ALL BY NAME {_build_rollup_level_sql()})
"""

TOP_ACCOUNTS = f"""
SELECT county, year_month,
       row_number() OVER (w ORDER BY round(sum_kwh, 6) DESC, account_id)::INT AS usage_rank,
       account_id, sum_kwh,
       if(sum(sum_kwh) OVER w > 0, sum_kwh / sum(sum_kwh) OVER w, NULL) AS county_share
FROM (SELECT DISTINCT ON (county, year_month, account_id) * FROM ({ACCOUNT_USAGE}))
WHERE sum_kwh IS NOT NULL
WINDOW w AS (PARTITION BY county, year_month)
QUALIFY usage_rank <= 10
"""


def _build_disclosure_level_sql(
    source_sql: str, level: int, partition_cols: str
) -> str:
    return f"""
    SELECT * REPLACE (coalesce(detail_level, if(
        count(*) OVER g >= 5 AND round(max(sum_kwh) OVER g / sum(sum_kwh) OVER g, 6) <= 0.5,
        {level}, NULL)) AS detail_level)
    FROM ({source_sql}) WINDOW g AS (PARTITION BY detail_level, {partition_cols})"""


_POSITIVE_USAGE = f"""
SELECT *, NULL::INT AS detail_level FROM ({ACCOUNT_USAGE}) WHERE round(sum_kwh, 6) > 0
QUALIFY row_number() OVER (PARTITION BY account_id, year_month ORDER BY county, major_sector) = 1
"""
_SAFE_BY_SECTOR = _build_disclosure_level_sql(
    _POSITIVE_USAGE, 3, "year_month, county, major_sector"
)

PUBLIC_USAGE = f"""
SELECT detail_level, year_month, if(detail_level > 1, county, NULL) AS county,
       if(detail_level > 2, major_sector, NULL) AS major_sector, count(*) AS accounts,
       sum(sum_kwh) AS sum_kwh
FROM ({_build_disclosure_level_sql(_build_disclosure_level_sql(_SAFE_BY_SECTOR, 2, "year_month, county"), 1, "year_month")})
WHERE detail_level IS NOT NULL GROUP BY ALL
"""
