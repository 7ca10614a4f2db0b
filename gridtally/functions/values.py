"""Numeric parsing of raw text, and small column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_filled(text: ColumnOrName) -> Column:
    """Return true unless the text is null, empty or only spaces. The result is never null."""
    return as_column(text).isNotNull() & (F.trim(text) != "")


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    text = as_column(text).cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def share_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole``, or null if the denominator is not positive."""
    return F.when(as_column(whole) > 0, as_column(part) / as_column(whole))


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap ``column`` so that a subsequent filter is not pushed below its projection.

    Spark pushes a filter down by inlining the projected expression into the predicate, which
    would parse every row twice. It cannot do so through a generator.
    """
    return F.explode(F.array(column))


def hash_bucket(key: ColumnOrName, num_buckets: int) -> Column:
    """Hash the key to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))
