"""Text column expressions and DataFrame helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_PER_CHUNK = 1024


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def to_valid_utf8(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it and wherever Spark inlines it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key(*content_columns: str) -> Column:
    """Build a non-null 16-byte row key from hashes of ``doc_id`` and the content columns.

    The content hash distinguishes rows with the same id; the id hash avoids skew from duplicates.
    """
    hashes = (
        F.xxhash64("doc_id"),
        F.xxhash64(*(F.xxhash64(name) for name in content_columns)),
    )
    return F.unhex(F.concat(*(F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes)))


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add ``columns`` without name collisions."""
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("row"), *extra_columns)


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or overwriting those given in ``results``."""
    row = F.col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Keep one row per ``key``. Each task deduplicates its own rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("nth", row_number).filter("nth = 1").drop("nth")


def replicate_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Replicate each ``key``'s row by its ``count_column`` value, with a zero-based index ``nth``.

    Rows with high counts are split into chunks and repartitioned so that many tasks generate
    their copies. All other rows are not shuffled.
    """
    num_copies = F.col(count_column)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_starts = F.explode(
        F.sequence(F.lit(0), num_copies - 1, F.lit(_COPIES_PER_CHUNK))
    )
    high_count_df = rows.filter(num_copies > _COPIES_PER_CHUNK).withColumn(
        "nth", chunk_starts
    )
    low_count_df = rows.filter(num_copies.between(1, _COPIES_PER_CHUNK)).withColumn(
        "nth", F.lit(0)
    )
    copy_indices = F.sequence(
        "nth", F.least(F.col("nth") + _COPIES_PER_CHUNK, num_copies) - 1
    )
    return low_count_df.union(
        high_count_df.repartition(num_partitions, "key", "nth")
    ).withColumn("nth", F.explode(copy_indices))
