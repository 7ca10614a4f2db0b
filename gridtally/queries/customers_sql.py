"""DuckDB SQL for the queries in ``customers``."""

CUSTOMER_ZIPS = """
SELECT account_id, service_address, naics,
       coalesce(trim(string_split(string_split(service_address, 'CA')[-1], '-')[1], ' '), '') AS zip
FROM customer_accounts
"""

CUSTOMER_INDUSTRIES = """
SELECT naics, account_id, service_address, naics_description, major_sector, naics_category,
       naics_ab1
FROM customer_accounts JOIN industry_codes USING (naics)
"""

CUSTOMER_AREAS = f"""
SELECT zip, account_id, service_address, naics, county, electric_utility_service_area
FROM ({CUSTOMER_ZIPS}) JOIN zip_areas USING (zip)
"""

CUSTOMER_COUNTIES = f"""
SELECT county, a.* EXCLUDE (county), left(fips_county, 4) AS fips_county, state_name
FROM ({CUSTOMER_AREAS}) a JOIN county_codes ON county = county_name
"""

CUSTOMERS_IN_STATE = (
    f"SELECT * FROM ({CUSTOMER_COUNTIES}) WHERE state_name = 'California'"
)

ACCOUNT_COUNTY_CODES = f"""
SELECT DISTINCT account_id, fips_county FROM ({CUSTOMERS_IN_STATE})
WHERE account_id IS NOT NULL AND fips_county IS NOT NULL
"""

ENRICHED_CUSTOMERS = f"""
SELECT account_id, naics AS naics_cis, zip, service_address, fips_county, naics_description,
       major_sector, naics_category, electric_utility_service_area, naics_ab1, county
FROM ({CUSTOMERS_IN_STATE}) JOIN industry_codes USING (naics)
"""

ACCOUNT_SECTORS = f"""
SELECT DISTINCT account_id, major_sector FROM ({CUSTOMER_INDUSTRIES}) WHERE major_sector IS NOT NULL
"""

MATCH_FAILURES = f"""
WITH places AS (FROM zip_areas JOIN county_codes ON county = county_name)
FROM (SELECT *, CASE
          WHEN NOT EXISTS (FROM industry_codes i WHERE i.naics = c.naics) THEN 'industry'
          WHEN NOT EXISTS (FROM zip_areas z WHERE z.zip = c.zip) THEN 'zip'
          WHEN NOT EXISTS (FROM places p WHERE p.zip = c.zip) THEN 'county'
          WHEN NOT EXISTS (FROM places p WHERE p.zip = c.zip AND state_name = 'California')
              THEN 'state' END AS reason
      FROM ({CUSTOMER_ZIPS}) c)
WHERE reason IS NOT NULL
"""

AMBIGUOUS_KEYS = f"""
WITH entries(key_column, key_value, entry) AS (
    SELECT 'naics', naics, i::VARCHAR FROM industry_codes i
    UNION ALL SELECT 'zip', zip, z::VARCHAR FROM zip_areas z
    UNION ALL SELECT 'county', county_name, c::VARCHAR FROM county_codes c
              WHERE state_name = 'California'),
uses(key_column, key_value) AS (
    SELECT 'naics', naics FROM customer_accounts
    UNION ALL SELECT 'zip', zip FROM ({CUSTOMER_ZIPS})
    UNION ALL SELECT 'county', county
              FROM ({CUSTOMER_ZIPS}) JOIN (SELECT DISTINCT zip, county FROM zip_areas) USING (zip))
FROM (SELECT key_column, key_value, count(*) AS lookup_rows, count(DISTINCT entry) AS variants
      FROM entries GROUP BY ALL HAVING lookup_rows > 1)
NATURAL JOIN (SELECT *, count(*) AS customer_rows FROM uses GROUP BY ALL)
"""
