"""Aggregate readings per series and timestamp without shuffling one row per timestamp.

Timestamps are nearly unique within a series, so grouping by them gains nothing from map-side
aggregation. A *block* stores eight timestamps, 15 minutes apart, as array *slots* in a single row.
Files store a meter's readings together, so grouping by block gives the same results with an
eighth of the rows. If a meter's clock is offset from the 15-minute grid, its blocks have the same
offset. Block size is fixed regardless of how many readings share a timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridtally.common.sizing import estimate_scan_partitions
from gridtally.functions.times import QUARTER_HOUR, epoch_seconds, from_epoch
from gridtally.functions.values import ColumnOrName, as_column

# Divides a day evenly, so a time of day maps to the same slot on every date. Larger blocks save
# little more, and are more expensive on unsorted input.
SLOTS_PER_BLOCK = 8


def with_block_and_slot(
    rows: DataFrame,
    ts_col: str = "ts",
    slots: int = SLOTS_PER_BLOCK,
    step_seconds: int = QUARTER_HOUR,
) -> DataFrame:
    """Add each timestamp's ``slot`` index and its ``block``, the epoch second of slot 0."""
    epoch_second = epoch_seconds(ts_col)
    slot = F.pmod(F.floor(epoch_second / step_seconds), F.lit(slots)).cast("int")
    return rows.withColumns({"block": epoch_second - slot * step_seconds, "slot": slot})


def slot_time(slot: ColumnOrName = "slot", step_seconds: int = QUARTER_HOUR) -> Column:
    """Return the timestamp of a slot in the row's block."""
    return from_epoch(F.col("block") + as_column(slot) * step_seconds)


def block_day() -> Column:
    """Return the date of the row's block."""
    return F.to_date(from_epoch("block"))


def pack(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by keys and block, producing an array of per-slot values for each SQL aggregate."""

    def aggregate_slots(aggregate: str) -> Column:
        slot_exprs = (
            f"{aggregate} FILTER (WHERE slot = {slot})"
            for slot in range(SLOTS_PER_BLOCK)
        )
        return F.expr(f"array({', '.join(slot_exprs)})")

    array_cols = [
        aggregate_slots(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]
    return with_block_and_slot(rows).groupBy("block", *keys).agg(*array_cols)


def merge_blocks(
    blocks: DataFrame, keys: Sequence[str], **agg_functions: str
) -> DataFrame:
    """Group by keys and block, aggregating each named array element-wise with its SQL function."""

    def aggregate_slots(name: str, function: str) -> Column:
        return F.array(
            [
                F.call_function(function, F.col(name)[slot])
                for slot in range(SLOTS_PER_BLOCK)
            ]
        )

    array_cols = [
        aggregate_slots(name, function).alias(name)
        for name, function in agg_functions.items()
    ]
    return blocks.groupBy("block", *keys).agg(*array_cols)


def unpack(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per slot with its ts and array values, including empty slots."""
    slots = blocks.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_BLOCK - 1)))
    )
    return _extract_slot_values(slots.withColumn("ts", slot_time()), blocks)


def unpack_by_day(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add read_day and ``unpack``, partitioned so a window over keys and read_day needs no shuffle.

    Partitions are sized for sorting the exploded slots rather than the much smaller blocks.
    """
    dated_blocks = blocks.withColumn("read_day", block_day())
    return unpack(
        dated_blocks.repartition(estimate_scan_partitions(blocks), *keys, "read_day")
    )


def join_slot_values(
    rows: DataFrame, ts_col: str, blocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the slot values for each row's keys and timestamp; null if no block matches."""
    return _extract_slot_values(
        with_block_and_slot(rows, ts_col).join(blocks, ["block", *keys], "left"), blocks
    )


def _extract_slot_values(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    array_cols = (
        field.name for field in blocks.schema if isinstance(field.dataType, ArrayType)
    )
    return rows.withColumns({name: F.get(name, "slot") for name in array_cols}).drop(
        "block", "slot"
    )
