"""Detect gaps in meter readings and generate the missing time slots.

Readings are never sorted. They are aggregated into contiguous spans, a few per account and day,
and only the spans are sorted. The span count is bounded by the time range covered, regardless of
an account's row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.times import QUARTER_HOUR, add_seconds, seconds_between
from gridtally.operators.blocks import with_block_and_slot, slot_time
from gridtally.operators.readings import FILE_ACCOUNT_KEYS

_MASK_BITS = 60


@dataclass(frozen=True)
class GapRule:
    """Settings for detecting and filling gaps between consecutive readings.

    Starting at the earlier reading, a slot is added every ``step_seconds`` while the later reading
    is still at least ``threshold_seconds`` ahead. Gaps longer than ``max_seconds`` are ignored.
    """

    step_seconds: int = QUARTER_HOUR
    threshold_seconds: int = 20 * 60
    max_seconds: int | None = None

    def __post_init__(self):
        if not 0 < self.step_seconds < self.threshold_seconds:
            raise ValueError("the step must be positive and shorter than the threshold")

    def slots_in(self, gap_seconds: Column) -> Column:
        """Return the number of missing slots in a gap of the given duration."""
        return F.floor((gap_seconds - self.threshold_seconds) / self.step_seconds) + 1


STANDARD_RULE = GapRule()


def build_contiguous_spans(
    readings: DataFrame, keys: Sequence[str], rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Build disjoint, gap-free spans (span_start to span_end) that cover all readings.

    A meter's timestamps are first aggregated into bitmasks with one bit per step, so only one row
    per 60 readings is shuffled. Each run of set bits becomes a span. Meters that share an account
    but have different clock offsets produce separate bitmasks, whose spans are merged within each
    60-step time bucket.
    """
    step = rule.step_seconds
    bitmasks = (
        with_block_and_slot(readings, slots=_MASK_BITS, step_seconds=step)
        .groupBy("block", *keys)
        .agg(F.expr("bit_or(shiftleft(1L, slot))").alias("mask"))
    )
    # A run starts at a 1 bit preceded by a 0; its length is the shifted mask's trailing-ones count.
    run_starts = F.col("mask").bitwiseAND(F.bitwise_not(F.shiftleft("mask", 1)))
    shifted_mask = F.expr("shiftright(mask, slot)")
    run_length = F.bit_count(shifted_mask.bitwiseAND(F.bitwise_not(shifted_mask + 1)))
    runs = (
        bitmasks.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(_MASK_BITS - 1)))
        )
        .filter(F.bit_get(run_starts, "slot") == 1)
        .select(
            *keys,
            F.floor(F.col("block") / (_MASK_BITS * step)).alias("stretch"),
            slot_time("slot", step).alias("span_start"),
            slot_time(F.col("slot") + run_length - 1, step).alias("span_end"),
        )
    )
    return merge_spans(runs, ["stretch", *keys], rule).drop("stretch")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Merge spans that overlap or are separated by less than the gap threshold."""
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_end = F.max("span_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "breaks", seconds_between(max_end, "span_start") >= rule.threshold_seconds
        )
        .withColumn("run", F.count_if("breaks").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
        )
        .drop("run")
    )


def with_next_start(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add next_start, the start of the following span. Spans must not overlap."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    return spans.withColumn("next_start", F.lead("span_start").over(window))


def find_gaps_between_spans(
    spans: DataFrame, keys: Sequence[str], rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Return the gaps between span_end and next_start that satisfy ``rule``."""
    gap_seconds = seconds_between("span_end", "next_start")
    is_gap = gap_seconds >= rule.threshold_seconds
    if rule.max_seconds is not None:
        is_gap &= gap_seconds <= rule.max_seconds
    return spans.filter(is_gap).select(
        *keys,
        F.col("span_end").alias("gap_start"),
        F.col("next_start").alias("gap_end"),
        gap_seconds.alias("gap_seconds"),
        rule.slots_in(gap_seconds).alias("missing_slots"),
    )


def detect_gaps(
    readings: DataFrame,
    keys: Sequence[str] = FILE_ACCOUNT_KEYS,
    rule: GapRule = STANDARD_RULE,
) -> DataFrame:
    """Return one row per gap with the keys, gap_start, gap_end, gap_seconds and missing_slots.

    Both bounds are timestamps of existing readings, so no gap is reported before the first reading
    or after the last. A reading with null kwh still counts as present.
    """
    spans = build_contiguous_spans(readings, keys, rule)
    return find_gaps_between_spans(with_next_start(spans, keys), keys, rule)


def missing_slots(gaps: DataFrame, rule: GapRule = STANDARD_RULE) -> DataFrame:
    """Explode each gap into one row per missing slot, with the slot's timestamp in ts.

    Slots are offset from the reading before the gap, not aligned to quarter-hour boundaries.
    """
    exploded = gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "missing_slots")))
    ts = add_seconds("gap_start", F.col("step") * rule.step_seconds)
    return exploded.withColumn("ts", ts).drop("step")
