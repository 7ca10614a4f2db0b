"""Helpers for building test inputs and comparing Spark results with each other and with DuckDB."""

import os
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.operators.calendar import build_donor_calendar

READINGS_SCHEMA = "source_file string, account_id string, ts timestamp_ntz, kwh double"
METER_HEADER = "Account_ID|date|time|kwh|peak_kwh"


def parse_datetime(text: str) -> datetime:
    """Parse an ISO timestamp such as ``2024-01-05 10:15``."""
    return datetime.fromisoformat(text)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_calendar(spark: SparkSession, *holidays: date) -> DataFrame:
    """Build the donor calendar for the given holidays."""
    return build_donor_calendar(
        make_df(spark, "holiday date", [(day,) for day in holidays])
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file, replacing each ``|`` with a tab."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines).replace("|", "\t"), encoding="utf-8"
    )
    return str(path)


def read_lines(path: Path) -> list[str]:
    """Return a file's header followed by its sorted rows, replacing each tab with ``|``."""
    header, *rows = path.read_text(encoding="utf-8").replace("\t", "|").split("\n")[:-1]
    return [header, *sorted(rows)]


def list_visible_files(folder: Path) -> dict[str, tuple[int, int]]:
    """Map each non-hidden file under ``folder`` to its inode and modification time."""
    file_stats = {
        path.relative_to(folder): path.stat()
        for path in folder.rglob("*")
        if path.is_file()
    }
    return {
        str(path): (stat.st_ino, stat.st_mtime_ns)
        for path, stat in file_stats.items()
        if not any(part.startswith((".", "_")) for part in path.parts)
    }


def table_folder(scale_factor: str) -> str:
    """Return the directory of Parquet tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB, ignoring row order and float rounding."""
    assert_same_table(result.toArrow(), run_sql(sql, folder))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match, using the same rules as ``assert_matches_sql``."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables match, using the same rules as ``assert_matches_sql``."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            is_equal = pc.fill_null(pc.equal(actual[name], expected[name]), False)
            both_null = pc.and_(actual[name].is_null(), expected[name].is_null())
            mismatch_index = pc.index(pc.or_(is_equal, both_null), False).as_py()
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding differences cannot misalign rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
