"""Readers for the holiday list, lookups, customer extracts, filings, logs and reports."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally import layouts
from gridtally.common.storage import Storage, literal_pattern
from gridtally.functions.values import to_number
from gridtally.operators.calendar import parse_holiday_dates
from gridtally.operators.customers import CALIFORNIA, Lookups, State
from gridtally.operators.filings import union_filings
from gridtally.sources.delimited import (
    COMMA_SEPARATED,
    TAB_SEPARATED,
    Dialect,
    Patterns,
    create_empty_df,
    read_by_position,
    read_delimited,
    read_layout,
    read_layout_per_pattern,
    read_without_headers,
    select_layout,
    split_patterns,
    build_string_schema,
)
from gridtally.sources.publish import write_file


class LookupFiles(NamedTuple):
    """Glob patterns for the three lookup tables."""

    industries: Patterns
    zip_areas: Patterns
    counties: Patterns

    @classmethod
    def in_folder(cls, folder: str) -> Self:
        """Build patterns for the CSV files in ``folder`` prefixed with naics, zip and county."""
        return cls(
            *(
                f"{literal_pattern(folder)}/{prefix}*.csv"
                for prefix in ("naics", "zip", "county")
            )
        )


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Read holidays from the ``date`` column of a CSV file with a header."""
    raw_df = read_layout(
        spark, literal_pattern(path), layouts.HOLIDAYS, COMMA_SEPARATED
    )
    return parse_holiday_dates(raw_df)


def write_holidays(holidays_df: DataFrame, path: str) -> None:
    """Write holidays to a hand-editable CSV file that ``read_holidays`` accepts."""
    lines_df = holidays_df.select(F.concat_ws(",", "holiday", "day_name").alias("line"))
    write_file(lines_df, {"line": "date,day_name"}, path)


def read_lookups(
    spark: SparkSession,
    files: LookupFiles | str,
    state: State = CALIFORNIA,
    dialect: Dialect = TAB_SEPARATED,
) -> Lookups:
    """Read the industry, ZIP and county lookups from explicit patterns or a single folder."""
    files = LookupFiles.in_folder(files) if isinstance(files, str) else files
    return Lookups(
        read_layout(spark, files.industries, layouts.INDUSTRIES, dialect),
        read_layout(spark, files.zip_areas, layouts.ZIP_AREAS, dialect),
        read_layout(spark, files.counties, layouts.COUNTIES, dialect),
        state,
    )


def read_customers(
    spark: SparkSession, patterns: Patterns, dialect: Dialect = TAB_SEPARATED
) -> DataFrame:
    """Read all rows of the customer extracts."""
    return read_layout_per_pattern(spark, patterns, layouts.CUSTOMERS, dialect)


def read_dated_customers(
    spark: SparkSession, patterns: Patterns, dialect: Dialect = TAB_SEPARATED
) -> DataFrame:
    """Read extracts, parsing ``extract_date`` from the ``yyyy-MM-dd`` required in file names."""
    file_name = F.col("_metadata.file_name")
    parsed_date = F.regexp_extract(file_name, r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    extract_date = F.coalesce(
        parsed_date,
        F.raise_error(F.concat(F.lit("no date in the name of "), file_name)),
    )
    dated_dfs = (
        read_delimited(spark, pattern, dialect).withColumn("extract_date", extract_date)
        for pattern in split_patterns(patterns)
    )
    layout = layouts.identity_layout(*layouts.CUSTOMERS, "extract_date")
    return reduce(DataFrame.union, (select_layout(df, layout) for df in dated_dfs))


def read_curated(spark: SparkSession, patterns: Patterns) -> DataFrame:
    """Read all curated readings as strings; the result is empty if given no patterns."""
    if not split_patterns(patterns):
        return create_empty_df(spark, build_string_schema(layouts.CURATED_READINGS))
    return select_layout(
        read_without_headers(spark, patterns), layouts.CURATED_READINGS
    )


def read_filings(
    spark: SparkSession, feeds: Mapping[str, Patterns], dialect: Dialect = TAB_SEPARATED
) -> DataFrame:
    """Read and union the utilities' filings, taking column names from the first feed's header."""
    filings_df = union_filings(
        {
            name: read_delimited(spark, feeds[name], dialect, keep_blank_rows=True)
            for name in feeds
        }
    )
    return select_layout(filings_df, {"utility": "utility", **layouts.FILINGS})


def read_audit_logs(spark: SparkSession, patterns: Patterns) -> DataFrame:
    """Read the five fields of the curation audit logs as strings."""
    return read_by_position(spark, patterns, layouts.FILE_AUDIT)


def read_report(spark: SparkSession, path: str, layout: layouts.Layout) -> DataFrame:
    """Read a saved report, casting its ``sum_`` columns back to numbers."""
    report_df = read_by_position(spark, literal_pattern(path), layout)
    return report_df.withColumns(
        {name: to_number(name) for name in layout if name.startswith("sum_")}
    )


def filter_matching_patterns(spark: SparkSession, patterns: Patterns) -> list[str]:
    """Return the patterns that match at least one path, as Spark fails on unmatched patterns."""
    storage = Storage(spark)
    return [
        pattern for pattern in split_patterns(patterns) if storage.last_match(pattern)
    ]
