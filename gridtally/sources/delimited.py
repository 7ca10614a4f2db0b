"""Readers for delimited text. All fields are read as strings to preserve leading zeros in codes."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.common.settings import preferring
from gridtally.common.storage import Storage, parent_folder
from gridtally.layouts import Layout
from gridtally.sources.headers import (
    is_arrow_readable,
    read_first_line,
    input_file_path,
)

Patterns = str | Sequence[str]
Dialect = Mapping[str, str]

TAB = "\t"
# Fields never contain tabs or line breaks, so quoting is disabled by default.
TAB_SEPARATED = {"header": "true", "sep": TAB, "quote": ""}
QUOTED_TAB_SEPARATED = {"header": "true", "sep": TAB, "escape": '"'}
COMMA_SEPARATED = {"header": "true", "sep": ",", "escape": '"'}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def split_patterns(patterns: Patterns) -> list[str]:
    """Split glob patterns on commas, except those escaped or inside ``{a,b}``."""
    arguments = [patterns] if isinstance(patterns, str) else patterns
    match_lists = (
        re.findall(r"(?:\\.|\{[^}]*\}|[^,])+", argument) for argument in arguments
    )
    return [
        pattern.strip()
        for matches in match_lists
        for pattern in matches
        if pattern.strip()
    ]


def build_string_schema(columns: Iterable[str]) -> str:
    """Build an all-string DDL schema from column names or a layout."""
    return ", ".join(f"{column} string" for column in columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_struct = F.lit(None).cast(f"struct<{schema}>")
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


def load_files(spark: SparkSession, paths: list[str], file_format: str) -> DataFrame:
    """Load explicit file paths, capping listing parallelism to avoid one task per file."""
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with preferring(spark, parallelism_key, spark.sparkContext.defaultParallelism):
        return spark.read.load(paths, file_format)


def read_delimited(
    spark: SparkSession,
    patterns: Patterns,
    dialect: Dialect = TAB_SEPARATED,
    keep_blank_rows: bool = False,
) -> DataFrame:
    """Read delimited files into one DataFrame, failing if their headers differ.

    Short rows are padded with nulls and extra fields are dropped. Spark skips lines containing
    only tabs and spaces; ``keep_blank_rows`` recovers those rows at the cost of a second scan.
    """
    paths = split_patterns(patterns)
    df = spark.read.options(**dialect, enforceSchema=False).csv(paths)
    return (
        df.union(_read_blank_rows(spark, paths, df.columns)) if keep_blank_rows else df
    )


def read_without_headers(spark: SparkSession, patterns: Patterns) -> DataFrame:
    """Read all data rows of large TSV files, including blank rows, in a single scan.

    Headers are compared up front, so the scan can drop every line equal to the header without
    tracking line positions. If the headers differ or Arrow cannot read them, this falls back to
    ``read_delimited``, which keeps header lines repeated within the data.
    """
    paths = split_patterns(patterns)
    storage = Storage(spark)
    sample_paths = {parent_folder(path): path for path in paths}.values()
    root, *other_roots = {
        re.match(r".*?:(//[^/]*)?/", storage.qualify(path))[0] for path in sample_paths
    }
    headers = []
    if not other_roots and is_arrow_readable(root):
        relative_path = F.substr(input_file_path(), F.lit(len(root) + 1)).alias("name")
        files_df = load_files(spark, paths, "binaryFile").select(relative_path)
        headers = (
            files_df.select(read_first_line(root, F.col("name"))).distinct().take(2)
        )
    if len(headers) != 1 or not (header := headers[0][0]).strip():
        return read_delimited(spark, paths, keep_blank_rows=True)
    line = F.col("value")
    lines_df = load_files(spark, paths, "text").filter(
        (line != header) & (F.trim(line) != "")
    )
    return lines_df.select(split_fields("value", header.split(TAB)))


def read_by_position(
    spark: SparkSession, patterns: Patterns, layout: Layout
) -> DataFrame:
    """Read TSV files by column position, skipping each header regardless of its content."""
    paths = split_patterns(patterns)
    df = (
        spark.read.schema(build_string_schema(layout.values()))
        .options(**TAB_SEPARATED)
        .csv(paths)
    )
    return df.toDF(*layout).union(_read_blank_rows(spark, paths, layout))


def split_fields(line_col: str, columns: Iterable[str]) -> list[Column]:
    """Extract the leading tab-separated fields of a column; empty or missing fields are null."""
    fields = F.split(line_col, TAB)
    return [
        F.nullif(F.get(fields, i), F.lit("")).alias(name)
        for i, name in enumerate(columns)
    ]


def _read_blank_rows(
    spark: SparkSession, paths: list[str], columns: Iterable[str]
) -> DataFrame:
    line = F.col("value")
    blank_df = spark.read.text(paths).filter(
        line.rlike(r"\A[\x00- ]*\z") & line.contains(TAB)
    )
    return blank_df.select(split_fields("value", columns))


def select_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Select a layout's columns by header name or column name, ignoring case and order."""
    available_cols = {name.lower(): name for name in df.columns}
    resolved_cols = {
        column: available_cols.get(header.lower()) or available_cols.get(column)
        for column, header in layout.items()
    }
    missing = [layout[column] for column, name in resolved_cols.items() if name is None]
    if missing:
        raise MissingColumnError(
            f"missing columns {missing}; the header holds {df.columns}"
        )
    return df.select(
        [F.col(f"`{name}`").alias(column) for column, name in resolved_cols.items()]
    )


def read_layout(
    spark: SparkSession,
    patterns: Patterns,
    layout: Layout,
    dialect: Dialect = TAB_SEPARATED,
    keep_blank_rows: bool = False,
) -> DataFrame:
    """Read a layout's columns from delimited files; the result is empty if given no patterns."""
    if not split_patterns(patterns):
        return create_empty_df(spark, build_string_schema(layout))
    return select_layout(
        read_delimited(spark, patterns, dialect, keep_blank_rows), layout
    )


def read_layout_per_pattern(
    spark: SparkSession,
    patterns: Patterns,
    layout: Layout,
    dialect: Dialect = TAB_SEPARATED,
) -> DataFrame:
    """Read each pattern separately and union all rows, as column order may vary by pattern."""
    dfs = (
        read_layout(spark, pattern, layout, dialect, keep_blank_rows=True)
        for pattern in split_patterns(patterns)
    )
    return reduce(
        DataFrame.unionByName, dfs, create_empty_df(spark, build_string_schema(layout))
    )
