"""Join key expressions for matching customers, usage and filings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions.values import ColumnOrName, as_column

OBSERVED = "N"
ESTIMATED = "Y"


def is_estimate(status: ColumnOrName) -> Column:
    """Return whether the status contains an uppercase ``Y``. The result is never null."""
    return F.coalesce(as_column(status).contains(ESTIMATED), F.lit(False))


def estimated_kwh(status: ColumnOrName, kwh: ColumnOrName) -> Column:
    """Return ``kwh`` for estimated readings and null for observed ones."""
    return F.when(is_estimate(status), as_column(kwh))


def feed_of(source_file: ColumnOrName) -> Column:
    """Return the top-level folder of a relative path, or an empty string for a root-level file."""
    in_folder = as_column(source_file).contains("/")
    return F.when(in_folder, F.substring_index(source_file, "/", 1)).otherwise("")


def zip_of(address: ColumnOrName, state_code: str = "CA") -> Column:
    """Extract the ZIP code as the trimmed text between the last state code and the next hyphen.

    Returns an empty string for a null address.
    """
    after_state = F.substring_index(address, state_code, -1)
    return F.coalesce(F.trim(F.substring_index(after_state, "-", 1)), F.lit(""))


def county_code(fips_county: ColumnOrName, length: int = 4) -> Column:
    """Return the FIPS code prefix that identifies the county in filings."""
    return F.substring(fips_county, 1, length)


def pad_month(month: ColumnOrName) -> Column:
    """Zero-pad or truncate the month string to two characters."""
    return F.lpad(month, 2, "0")


def short_year(year: ColumnOrName) -> Column:
    """Drop the first two characters of the year, returning an empty string for null."""
    return F.coalesce(F.substr(year, F.lit(3)), F.lit(""))


def filing_period(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Build a filing's ``yyMM`` period without validation; a null month gives an empty string."""
    return F.coalesce(F.concat(short_year(year), pad_month(month)), F.lit(""))


def checked_year(year: ColumnOrName) -> Column:
    """Parse a four-digit year as an integer, returning null if invalid."""
    return F.regexp_extract(year, r"\A\d{4}\z", 0).try_cast("int")


def checked_month(month: ColumnOrName) -> Column:
    """Parse a one- or two-digit month (1-12) as an integer, returning null if invalid."""
    return F.regexp_extract(month, r"\A(?:0?[1-9]|1[0-2])\z", 0).try_cast("int")


def normalised_address(address: ColumnOrName) -> Column:
    """Trim and uppercase the address, collapsing repeated spaces."""
    return F.upper(F.regexp_replace(F.trim(address), " {2,}", " "))
