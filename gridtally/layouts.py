"""Layouts of the delimited files. Each maps column names to file headers, in file order.

The headers match what the utilities deliver and downstream consumers expect, including the
misspelling ``Distination``.
"""

from collections.abc import Mapping

Layout = Mapping[str, str]


def identity_layout(*columns: str) -> Layout:
    """Build a layout that uses the column names as headers."""
    return {column: column for column in columns}


RAW_READINGS = {
    "account_id": "Account_ID",
    "read_date": "date",
    "read_time": "time",
    "kwh": "kwh",
    "peak_kwh": "peak_kwh",
}
ARRIVING_READINGS = {
    "source_file": "source_file",
    **RAW_READINGS,
    "received_at": "received_at",
}
CURATED_READINGS = {**RAW_READINGS, "status": "status"}
REJECTED_READINGS = {"source_file": "source_file", **RAW_READINGS, "reason": "reason"}
REJECTED_USAGE = {**CURATED_READINGS, "reason": "reason"}

HOLIDAYS = {"holiday_date": "date"}
CUSTOMERS = identity_layout("account_id", "service_address", "naics")
INDUSTRIES = identity_layout(
    "naics", "naics_description", "major_sector", "naics_category", "naics_ab1"
)
ZIP_AREAS = identity_layout("zip", "county", "electric_utility_service_area")
COUNTIES = {**identity_layout("county_name", "fips_county"), "state_name": "state"}
FILINGS = {
    "filing_year": "year",
    "filing_month": "month",
    "county_code": "countyCode",
    "naics": "NAICS",
    "kwh": "kwh",
}

ACCOUNT_USAGE = {
    **identity_layout(
        "account_id", "naics_cis", "zip", "service_address", "sum_kwh", "fips_county"
    ),
    **identity_layout("naics_description", "major_sector", "naics_category"),
    **identity_layout("electric_utility_service_area", "naics_ab1"),
    "year_month": "Year_Month",
    "sum_extrapolated_value": "sum_Extrapolated_value",
    "county": "county",
}
FILING_TOTALS = {
    "naics": "NAICS",
    "county_code": "countyCode",
    **identity_layout("q_yearmonth", "sum_qfer_kwh"),
}
RECONCILIATION = {**ACCOUNT_USAGE, **FILING_TOTALS}
USAGE_BY_VERSION = {
    **identity_layout(
        "account_id", "year_month", "version_no", "naics", "county_code", "placement"
    ),
    **identity_layout("sum_kwh", "sum_extrapolated_value"),
}
PUBLIC_USAGE = identity_layout(
    "detail_level", "year_month", "county", "major_sector", "accounts", "sum_kwh"
)
WITHHELD_USAGE = identity_layout("year_month", "accounts", "sum_kwh")

FILE_AUDIT = {
    "source_file": "Source",
    "destination_file": "Distination",
    "file_size": "File_Size",
    "rows_read": "Row_Count",
    "run_time": "Time",
}
FAILED_FILES = {
    "source_file": "Source",
    "outcome": "Outcome",
    "failure": "Error",
    "run_time": "Time",
}
DATASET_AUDIT = {
    "source": "Source",
    "destination_file": "Destination",
    "data_size": "Size",
    "rows_read": "Row_Count",
    "run_time": "Time",
}
