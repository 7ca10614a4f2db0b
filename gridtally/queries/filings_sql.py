"""DuckDB SQL for the queries in ``filings``."""

from gridtally.queries.readings_sql import number

FILINGS = """
SELECT 'north' AS utility, * FROM filings_north UNION ALL SELECT 'south', * FROM filings_south
"""

_MONTH_PART = "lpad(filing_month, 2, '0')"
_YEAR_PART = "coalesce(substr(filing_year, 3), '')"
_PERIOD = f"coalesce({_YEAR_PART} || {_MONTH_PART}, '')"
_YEAR_IS_VALID = "regexp_full_match(filing_year, '[0-9]{4}')"
_MONTH_IS_VALID = """
regexp_full_match(filing_month, '[0-9]{1,2}') AND try_cast(filing_month AS INT) BETWEEN 1 AND 12
"""

PADDED_MONTHS = f"SELECT *, {_MONTH_PART} AS month_part FROM ({FILINGS})"
SHORT_YEARS = f"SELECT *, {_YEAR_PART} AS year_part FROM ({FILINGS})"
FILING_PERIODS = f"SELECT *, {_PERIOD} AS q_yearmonth FROM ({FILINGS})"

FILED_AMOUNTS = f"""
SELECT q_yearmonth, county_code, naics, {number("kwh")} AS qfer_kwh FROM ({FILING_PERIODS})
"""

FILING_TOTALS = f"""
SELECT naics, county_code, q_yearmonth, sum(qfer_kwh) AS sum_qfer_kwh
FROM ({FILED_AMOUNTS}) GROUP BY ALL
"""

INVALID_LINES = f"""
FROM (SELECT *, concat_ws(',',
          if({_YEAR_IS_VALID}, NULL, 'year'),
          if({_MONTH_IS_VALID}, NULL, 'month'),
          if(county_code IN (SELECT left(fips_county, 4) FROM county_codes
                             WHERE state_name = 'California'), NULL, 'county'),
          if(naics IN (SELECT naics FROM industry_codes), NULL, 'naics'),
          if({number("kwh")} IS NOT NULL, NULL, 'kwh')) AS faults
      FROM ({FILINGS}))
WHERE faults <> ''
"""

VALID_LINES = f"""
SELECT utility, naics, county_code, try_cast(filing_year AS INT) AS filing_year,
       try_cast(filing_month AS INT) AS filing_month, {number("kwh")} AS amount
FROM ({FILINGS}) WHERE {_YEAR_IS_VALID} AND {_MONTH_IS_VALID} AND amount IS NOT NULL
"""

QUARTERLY_GROWTH = f"""
WITH quarters AS (
    SELECT naics, county_code, filing_year, (filing_month + 2) // 3 AS filing_quarter,
           sum(amount) AS filed_kwh, sum(amount) FILTER (utility = 'north') AS north_kwh,
           sum(amount) FILTER (utility = 'south') AS south_kwh
    FROM ({VALID_LINES}) GROUP BY ALL)
SELECT q.*, p.filed_kwh AS prior_year_kwh,
       if(p.filed_kwh > 0, q.filed_kwh / p.filed_kwh, NULL) AS growth_ratio
FROM quarters q
LEFT JOIN quarters p ON p.naics IS NOT DISTINCT FROM q.naics
 AND p.county_code IS NOT DISTINCT FROM q.county_code
 AND p.filing_year = q.filing_year - 1 AND p.filing_quarter = q.filing_quarter
"""
