"""Parse raw meter data into typed readings, and format estimates back into strings.

*Raw* rows have the string columns account_id, read_date, read_time, kwh and peak_kwh. *Readings*
have account_id, ts and numeric kwh and peak_kwh. Other columns, such as source_file, pass through.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.codes import ESTIMATED, OBSERVED, is_estimate
from gridtally.functions.times import (
    format_date,
    format_time,
    parse_date,
    parse_timestamp,
)
from gridtally.functions.values import prevent_filter_pushdown, is_filled, to_number

# Keys that identify a time series. Gap detection and imputation donors are scoped to one file.
FILE_ACCOUNT_KEYS = ("source_file", "account_id")
ACCOUNT_KEYS = ("account_id",)

_DATE_HEADER = "date"


def _get_or_parse_timestamp(raw: DataFrame) -> Column:
    return (
        F.col("ts")
        if "ts" in raw.columns
        else parse_timestamp("read_date", "read_time")
    )


def _parse_numeric_columns(df: DataFrame) -> DataFrame:
    numeric_cols = {"kwh": to_number("kwh"), "peak_kwh": to_number("peak_kwh")}
    return df.withColumns(numeric_cols).drop("read_date", "read_time")


def with_timestamp(raw: DataFrame) -> DataFrame:
    """Add ts, which is null if parsing fails. An existing ts column is reused without reparsing."""
    return raw.withColumn("ts", _get_or_parse_timestamp(raw))


def parse_readings(raw: DataFrame) -> DataFrame:
    """Parse all raw rows and add is_valid. Malformed timestamps and numbers become null."""
    parsed = _parse_numeric_columns(with_timestamp(raw))
    return parsed.withColumn(
        "is_valid", is_filled("account_id") & F.col("ts").isNotNull()
    )


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that have an account ID and a valid date and time, with ts added."""
    with_account = raw.filter(is_filled("account_id"))
    return with_account.withColumn(
        "ts", prevent_filter_pushdown(_get_or_parse_timestamp(raw))
    ).filter("ts is not null")


def parse_valid_readings(raw: DataFrame) -> DataFrame:
    """Parse the valid raw rows into readings; kwh and peak_kwh may still be null."""
    return _parse_numeric_columns(filter_valid_rows(raw))


def filter_non_null_kwh(readings: DataFrame) -> DataFrame:
    """Return the readings with non-null kwh."""
    return readings.withColumn("kwh", prevent_filter_pushdown(F.col("kwh"))).filter(
        "kwh is not null"
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid raw rows as is, adding the first matching rejection reason."""
    reason = (
        F.when(F.col("read_date") == _DATE_HEADER, "header")
        .when(~is_filled("account_id"), "no_account")
        .when(parse_date("read_date").isNull(), "bad_date")
        .otherwise("bad_time")
    )
    invalid = raw.filter(
        ~is_filled("account_id") | _get_or_parse_timestamp(raw).isNull()
    )
    return invalid.withColumn("reason", reason)


def drop_header_lines(raw: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Drop embedded header rows and, unless ``keep_undated`` is set, rows with a null read_date."""
    is_data = F.col("read_date") != _DATE_HEADER
    return raw.filter(
        is_data | F.col("read_date").isNull() if keep_undated else is_data
    )


def format_readings(readings: DataFrame) -> DataFrame:
    """Convert ts to meter file format: read_date as ``MM/dd/yy`` and read_time as ``HH:mm:ss``."""
    formatted_cols = {"read_date": format_date("ts"), "read_time": format_time("ts")}
    return readings.withColumns(formatted_cols).drop("ts")


def flag_observed(df: DataFrame) -> DataFrame:
    """Set status to ``OBSERVED`` to mark rows as actual meter readings."""
    return df.withColumn("status", F.lit(OBSERVED))


def flag_estimated(
    estimates: DataFrame,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
    fallback_kwh: float | None = None,
) -> DataFrame:
    """Convert estimates to ``ESTIMATED`` readings, using ``fallback_kwh`` if no donor was found.

    Peak demand is not estimated, so peak_kwh is set to 0.
    """
    kwh = F.coalesce("kwh", F.lit(fallback_kwh)).alias("kwh")
    literal_cols = F.lit(0.0).alias("peak_kwh"), F.lit(ESTIMATED).alias("status")
    return estimates.select(*keys, "ts", kwh, *literal_cols)


def split_records(
    records: DataFrame, column: str, field_names: Sequence[str], sep: str = ","
) -> DataFrame:
    """Split a delimited column into ``field_names`` and store the total field count in n_fields.

    Quoting is not supported. Extra fields are dropped and missing fields are null.
    """
    tokens = F.split(column, re.escape(sep))
    fields = [
        F.get(tokens, index).alias(name) for index, name in enumerate(field_names)
    ]
    other_cols = [name for name in records.columns if name != column]
    return records.select(*other_cols, *fields, F.array_size(tokens).alias("n_fields"))


def deduplicate_estimates(curated: DataFrame) -> DataFrame:
    """Drop exact duplicates among estimated rows, such as those left by overlapping job runs.

    Duplicate observed rows are kept because several meters may report under one account.
    """
    is_estimated = is_estimate("status")
    return curated.filter(~is_estimated).union(curated.filter(is_estimated).distinct())
