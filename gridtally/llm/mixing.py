"""Mix sources to target weights by balanced sampling of whole documents.

A source's target divided by its size is the expected number of copies of each of its documents. The
integer part is always included. The fractional part is an inclusion probability, which the cube
method (Deville and Tillé, "Efficient balanced sampling", 2004) resolves to 0 or 1. Its *flight
phase* randomly adjusts the probabilities, preserving the source's expected word and document counts,
until few are undecided. Its *landing phase* tries every way to round those. The flight phase runs on
blocks of a source in separate tasks, then again on their merged undecided units, so no task has to
hold a large source.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.common.ranking import with_running_totals
from gridtally.common.scratch import materialize
from gridtally.llm.columns import (
    deduplicate_by_key,
    pack_row,
    replicate_rows,
    row_key,
    text_or_empty,
    unpack_row,
    word_count,
)

# A probability this close to 0 or 1 is treated as decided.
_TOLERANCE = 1e-9

# The last flight phase skips this many documents, so the landing phase has sizes to choose from.
_SPARED = 10


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    range_key = F.struct(
        F.isnull("source").alias("last"), F.substring("source", 1, 2).alias("start")
    )
    ranked = with_running_totals(
        docs.select("source").distinct(), [], range_key, ["source"], F.lit(1)
    )
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def compute_source_targets(
    sources: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` to a small table of source_size and weight.

    A budget of ``fraction`` times the total size is allocated by weight. Each source is capped at
    ``max_repeats`` times its own size, and the excess is redistributed to the others by weight.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_repeats * size
        remaining_budget = F.sum(
            fraction * size - F.when(is_capped, max_repeats * size).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-13):
            return sources.withColumn(
                "target", F.least(weight * scale, max_repeats * size)
            )
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute the ``copies`` per document that meet the word targets of ``compute_source_targets``.

    The other columns are doc_id, source, size, source_size, target, key (the ``row_key``) and
    ``rows``. Duplicate rows are planned as one unit: ``rows`` counts them and ``copies`` is their
    combined total.

    ``weights`` has one row per source; sources without a weight are excluded. A null source is
    treated as its own source, and a null text has size zero. Each source is within half of its
    largest document of its target, and a source without words contributes nothing. The result is
    deterministic for a given seed, regardless of row order or partitioning.
    """
    doc_sizes = docs.select(
        row_key("source", "text").alias("key"),
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    source_sizes = units.groupBy(F.col("source").alias("of")).agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / block_rows).alias("blocks"),
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    weighted_sources = source_sizes.join(
        weights.select("source", "weight"), same_source, "left"
    ).select(
        *source_sizes.columns,
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )
    sources = compute_source_targets(
        materialize(weighted_sources), fraction, max_repeats
    )

    # Round so that Spark's floating-point summation order cannot affect the sample.
    sampling_rate = F.round(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), 12
    )
    expected_copies = F.col("rows") * sampling_rate
    key_hash = F.xxhash64(F.lit(seed), "key")
    planned = units.join(sources, same_source).select(
        *units.columns,
        "source_size",
        "target",
        F.floor(expected_copies).alias("copies"),
        (expected_copies % 1).alias("chance"),
        F.pmod(key_hash, "blocks").alias("block"),
    )
    sampled = _draw_balanced_sample(
        planned, sources.agg(F.max("blocks")).first()[0] or 1, block_rows, seed
    )
    copies = F.col("copies") + F.col("chance").cast("long")
    return materialize(sampled.withColumn("copies", copies).drop("chance", "block"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, by the number of copies from ``plan_mix``."""
    plan = plan_mix(docs, weights, fraction, max_repeats, seed).where("copies > 0")
    selected = deduplicate_by_key(pack_row(docs, key=row_key("source", "text"))).join(
        plan, "key"
    )
    return unpack_row(replicate_rows(selected, "copies"))


def run_flight_phase(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[int]:
    """Resolve in place the probabilities that have a draw; return up to two undecided indices.

    The sum and the size-weighted sum of the probabilities are invariant, and each probability keeps
    its expected value. Every step moves three undecided probabilities along the direction that
    preserves both sums until one reaches 0 or 1. A uniform draw picks the sign of the step.
    """
    undecided = []
    for unit, draw in enumerate(draws):
        undecided = _undecided_units(probs, [*undecided, unit])
        if len(undecided) < 3:
            continue
        a, b, c = (sizes[i] for i in undecided)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        updates = [
            (i, delta) for i, delta in zip(undecided, direction, strict=True) if delta
        ]
        max_forward = min(((delta > 0) - probs[i]) / delta for i, delta in updates)
        max_backward = min((probs[i] - (delta < 0)) / delta for i, delta in updates)
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, delta in updates:
            probs[i] += step * delta
    return _undecided_units(probs, undecided)


def run_landing_phase(probs: list[float], sizes: list[int]) -> None:
    """Round the few undecided probabilities in place.

    Minimizes the word count error while keeping the document count error below two.
    """
    units = _undecided_units(probs, range(len(probs)))
    outcomes = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    deltas = outcomes - np.take(probs, units)
    word_errors = np.abs(deltas @ np.take(sizes, units))
    doc_errors = np.abs(deltas.sum(axis=1))
    best = np.lexsort((doc_errors, word_errors, doc_errors > 2 - _TOLERANCE))[0]
    for unit, decision in zip(units, outcomes[best], strict=True):
        probs[unit] = float(decision)


def _undecided_units(probs: list[float], units: Sequence[int]) -> list[int]:
    for unit in units:
        if not _TOLERANCE < probs[unit] < 1 - _TOLERANCE:
            probs[unit] = float(round(probs[unit]))
    return [unit for unit in units if 0 < probs[unit] < 1]


def _draw_balanced_sample(
    units: DataFrame, num_blocks: int, block_rows: int, seed: int
) -> DataFrame:
    """Resolve each ``chance`` to 0 or 1.

    Runs flight phases on progressively merged blocks, followed by one landing phase.
    """
    undecided = units.select("key", "source", "block", "size", "chance")
    decided = []
    merge_factor = max(2, block_rows // 2)
    while num_blocks > 1:
        flight_result = materialize(
            _run_flight_per_block(undecided, (seed, num_blocks), landing=False)
        )
        decided.append(flight_result.where("chance in (0, 1)"))
        undecided = flight_result.where("chance not in (0, 1)")
        undecided = undecided.withColumn(
            "block", F.floor(F.col("block") / merge_factor)
        )
        num_blocks = -(-num_blocks // merge_factor)
    decided.append(_run_flight_per_block(undecided, (seed, num_blocks), landing=True))
    decisions = reduce(DataFrame.unionByName, decided).select("key", "chance")
    return units.drop("chance").join(decisions, "key")


def _run_flight_per_block(
    units: DataFrame, seeds: tuple[int, int], landing: bool
) -> DataFrame:
    def sample_block(block: pd.DataFrame) -> pd.DataFrame:
        # Process large documents first, while many others remain to balance them.
        block["flies"] = block["draw"].rank() > landing * _SPARED
        block = block.sort_values(["flies", "size", "key"], ascending=False)
        probs = block["chance"].tolist()
        sizes = block["size"].tolist()
        run_flight_phase(probs, sizes, block.pop("draw")[block.pop("flies")].tolist())
        if landing:
            run_landing_phase(probs, sizes)
        return block.assign(chance=probs)

    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(*map(F.lit, seeds), "key"), 11
    ) / float(1 << 53)
    blocks = units.withColumn("draw", uniform_draw).groupBy("source", "block")
    return blocks.applyInPandas(sample_block, units.schema)
