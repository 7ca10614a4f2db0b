"""DuckDB SQL for the queries in ``readings``, plus number, date and time parsing helpers."""


def number(column: str) -> str:
    """Build SQL that parses a string column as a finite number."""
    decimal_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"""
    CASE WHEN regexp_full_match(trim({column}, ' '), '{decimal_pattern}')
              AND isfinite(try_cast({column} AS DOUBLE))
         THEN try_cast({column} AS DOUBLE) END"""


def day(column: str) -> str:
    """Build SQL that parses a month/day/year string column as a date."""
    parts = f"string_split(trim({column}, ' '), '/')"
    return f"""
    CASE WHEN regexp_full_match(trim({column}, ' '), '[0-9][0-9]?/[0-9][0-9]?/(20)?[0-9][0-9]')
         THEN try_cast('20' || right({parts}[3], 2) || '-' || {parts}[1] || '-' || {parts}[2] AS DATE)
    END"""


def parse_time_sql(column: str) -> str:
    """Build SQL that parses an hour:minute:second string column as a time."""
    return f"""
    CASE WHEN regexp_full_match(trim({column}, ' '), '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
         THEN try_cast(trim({column}, ' ') AS TIME) END"""


HAS_ACCOUNT = "coalesce(trim(account_id, ' ') <> '', false)"
TIMESTAMP = f"({day('read_date')} + {parse_time_sql('read_time')})"
RAW_FIELDS = "account_id, read_date, read_time, kwh, peak_kwh"

VALID_READINGS = f"""
SELECT source_file, account_id, {TIMESTAMP} AS ts, {number("kwh")} AS kwh,
       {number("peak_kwh")} AS peak_kwh, received_at
FROM meter_readings
WHERE {HAS_ACCOUNT} AND {TIMESTAMP} IS NOT NULL
"""

MEASURED_READINGS = f"SELECT * FROM ({VALID_READINGS}) WHERE kwh IS NOT NULL"

TYPED_READINGS = f"SELECT * EXCLUDE (received_at) FROM ({VALID_READINGS})"

PARSED_READINGS = f"""
SELECT source_file, account_id, {TIMESTAMP} AS ts, {number("kwh")} AS kwh,
       {number("peak_kwh")} AS peak_kwh, {HAS_ACCOUNT} AND ts IS NOT NULL AS is_valid
FROM meter_readings
"""

REJECTED_READINGS = f"""
SELECT source_file, {RAW_FIELDS},
       CASE WHEN read_date = 'date' THEN 'header'
            WHEN NOT {HAS_ACCOUNT} THEN 'no_account'
            WHEN {day("read_date")} IS NULL THEN 'bad_date'
            WHEN {parse_time_sql("read_time")} IS NULL THEN 'bad_time' END AS reason
FROM meter_readings
WHERE reason IS NOT NULL
"""

ARCHIVE_WITHOUT_HEADERS = "SELECT * FROM archived_readings WHERE read_date <> 'date'"

OBSERVED_ROWS = f"""
SELECT source_file, {RAW_FIELDS}, 'N' AS status
FROM meter_readings
WHERE {HAS_ACCOUNT} AND {TIMESTAMP} IS NOT NULL
"""

FORMATTED_READINGS = f"""
SELECT source_file, account_id, strftime(ts, '%m/%d/%y') AS read_date,
       strftime(ts, '%H:%M:%S') AS read_time, kwh, peak_kwh
FROM ({VALID_READINGS})
"""

ARCHIVE_WITH_DISTINCT_ESTIMATES = f"""
FROM archived_readings
QUALIFY status IS NULL OR status NOT LIKE '%Y%'
     OR row_number() OVER (PARTITION BY {RAW_FIELDS}, status) = 1
"""
