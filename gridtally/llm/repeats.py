"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A corpus-wide suffix array would not fit in one task, but identical windows share an anchor, so
segments with different anchors never need comparing. Segments with a unique anchor contain no
repeats, and identical segments are collapsed into one with a count. The remaining segments are
shuffled by anchor and sharded round-robin. The shards' BWTs are merged by interleave refinement, and
the repeats are the suffix intervals whose common prefix is as long as the window.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.common.joins import attach
from gridtally.common.scratch import materialize
from gridtally.llm import bwt
from gridtally.llm.anchors import segment_by_anchor
from gridtally.llm.arrays import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_batches,
    flatten_text_bytes,
)
from gridtally.llm.columns import let, pack_row, row_key, text_or_empty, unpack_row
from gridtally.llm.workspace import workspace

# Target segment bytes and number of shards per BWT merge.
_MERGE_BYTES = 1 << 18
_NUM_SHARDS = 8

_VARIANT_KEYS = ["anchor", "content"]


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    whole_characters: bool = False,
    merge_segments: int = 2048,
) -> DataFrame:
    """Add ``spans``, the UTF-8 byte ranges removed from each text, and ``kept``, the remaining bytes.

    A byte is removed if it is part of a ``window``-byte substring that also occurs elsewhere in the
    same or another text. All occurrences are removed, including overlapping ones, and matches never
    cross texts. Spans are maximal, sorted and end-exclusive. With ``whole_characters`` they are
    extended to character boundaries, so that ``kept`` is valid UTF-8.

    A skewed anchor with more than ``merge_segments`` segments, whether from distinct segments or
    duplicate rows, is too large for one merge. Its windows are counted with a distributed
    aggregation instead, with the same result.

    All rows are preserved. Null text is treated as empty, text shorter than the window is unchanged,
    and a duplicate row counts as another occurrence. Null or duplicate ids do not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one byte")
    limit_arrow_batch_size(docs.sparkSession)
    rows = pack_row(docs, key=row_key("text"))
    content = text_or_empty("row.text").cast("binary")
    texts = rows.select("key", content.alias("text"))
    with workspace(docs.sparkSession, "segments") as store:
        segments = store(segment_by_anchor(texts, window))
        shared_anchors = (
            segments.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        candidates = materialize(
            attach(segments, shared_anchors, "anchor", "left_semi")
        )
        key_counts = (
            segments.filter("start = 0").groupBy("key").agg(F.count("*").alias("rows"))
        )
        duplicate_counts = materialize(key_counts.filter("rows > 1"))

    variants = candidates.groupBy(*_VARIANT_KEYS).agg(
        F.count("*").alias("copies"),
        F.min(F.struct("key", "start", "length")).alias("place"),
    )
    skewed_anchors = _count_rows_per_anchor(variants, duplicate_counts).filter(
        F.col("count") > merge_segments
    )
    variants = materialize(attach(variants, skewed_anchors, "anchor", "left"))
    bwt_repeats = _merged_repeats(
        _with_segment_bytes(variants.filter("count is null"), rows, content), window
    )
    hash_repeats = _find_repeats_by_hash(
        _with_segment_bytes(variants.filter("count > 0"), rows, content), window
    )

    run = F.array(F.col("start") + F.col("first"), F.col("start") + F.col("end"))
    runs = (
        attach(candidates, bwt_repeats.unionByName(hash_repeats), _VARIANT_KEYS)
        .groupBy("key")
        .agg(F.flatten(F.sort_array(F.collect_set(run))).alias("runs"))
    )
    deduplicated = attach(rows, runs, "key", "left").select(
        "row", _remove_spans(content, F.col("runs"), whole_characters).alias("cut")
    )
    return unpack_row(deduplicated, spans=F.col("cut.spans"), kept=F.col("cut.kept"))


def _count_rows_per_anchor(
    variants: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Count the rows ``_with_segment_bytes`` produces per anchor, including those from duplicates."""
    source_rows = variants.select("anchor", "place.key").join(
        duplicate_counts, "key", "left"
    )
    return source_rows.groupBy("anchor").agg(
        F.sum(F.coalesce("rows", F.lit(1))).alias("count")
    )


def _with_segment_bytes(
    variants: DataFrame, rows: DataFrame, content: Column
) -> DataFrame:
    """Add each distinct segment's bytes as ``text``, read from the first text that contains it."""
    segments_by_key = variants.groupBy("place.key").agg(
        F.collect_list(
            F.struct(*_VARIANT_KEYS, "copies", "place.start", "place.length")
        ).alias("wanted")
    )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda seg: seg.withField(
                "text", data.substr(seg["start"] + 1, seg["length"])
            ),
        )

    segments = attach(rows, segments_by_key, "key").select(
        F.inline(let(content, extract_segments))
    )
    return segments.select(*_VARIANT_KEYS, "copies", "text")


def _merged_repeats(variants: DataFrame, window: int) -> DataFrame:
    """Find each segment's runs of repeated windows by BWT merge, as byte offsets ``first``, ``end``."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_anchor(batches):
            segment_indices, starts, ends = _find_repeated_runs(
                batch["text"], batch["copies"].to_numpy(), window
            )
            matches = batch.select(_VARIANT_KEYS).take(segment_indices)
            yield matches.append_column(
                "first", pa.array(starts, pa.int32())
            ).append_column("end", pa.array(ends, pa.int32()))

    sorted_variants = variants.repartition("anchor").sortWithinPartitions(
        *_VARIANT_KEYS
    )
    return sorted_variants.mapInArrow(
        find_repeats, "anchor long, content long, first int, end int"
    )


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted segments and rebatch to about ``_MERGE_BYTES``, never splitting an anchor."""
    pending = []
    for chunk in split_batches(batches, _MERGE_BYTES):
        batch = pa.concat_batches([*pending, chunk])
        anchors, contents = (batch[name].to_numpy() for name in _VARIANT_KEYS)
        is_first = np.append(
            True, (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1])
        )
        batch, last_anchor_start = batch.filter(is_first), np.searchsorted(
            anchors[is_first], anchors[-1]
        )
        if last_anchor_start:
            yield batch[:last_anchor_start]
        pending = [batch[last_anchor_start:]]
    yield from pending


def _find_repeated_runs(
    segments: pa.Array, copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index and the start and end byte offsets of each run of repeated windows."""
    # Shard round-robin: adjacent segments are similar, and dissimilar strings sort faster.
    shard_order = np.argsort(np.arange(len(segments)) % _NUM_SHARDS, kind="stable")
    data, offsets = flatten_text_bytes(segments.take(shard_order))
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], bwt.END)
    offsets = offsets + np.arange(len(offsets))
    shard_offsets = offsets[sizes_to_offsets(np.bincount(shard_order % _NUM_SHARDS))]

    shards = [
        bwt.transform(symbols[start:end]) for start, end in pairwise(shard_offsets)
    ]
    merged = bwt.merge([transform for transform, _ in shards], window)
    suffix_starts = np.concatenate(
        [
            suffix_starts + base
            for (_, suffix_starts), base in zip(shards, shard_offsets)
        ]
    )

    # If a segment has multiple copies, all of its windows are repeats.
    segment_indices = offsets_to_parent_indices(offsets)
    is_repeated = (copies[shard_order] > 1)[segment_indices]
    is_repeated &= np.arange(len(symbols)) + window < offsets[1:][segment_indices]
    prefix_matches = np.flatnonzero(merged.common == window)
    is_repeated[
        suffix_starts[
            merged.interleave[np.concatenate((prefix_matches - 1, prefix_matches))]
        ]
    ] = True

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    run_starts, run_ends = edges[0::2], edges[1::2]
    base = offsets[segment_indices[run_starts]]
    return (
        shard_order[segment_indices[run_starts]],
        run_starts - base,
        run_ends - base + window - 1,
    )


def _find_repeats_by_hash(variants: DataFrame, window: int) -> DataFrame:
    """Find the same runs as ``_merged_repeats`` by hashing each window and counting occurrences."""
    window_start = F.explode(F.sequence(F.lit(0), F.length("text") - window)).alias(
        "first"
    )
    digest = F.unhex(F.md5(F.col("text").substr(F.col("first") + 1, F.lit(window))))
    windows = (
        variants.distinct()
        .select("*", window_start)
        .select(*_VARIANT_KEYS, "copies", "first", digest.alias("digest"))
    )
    duplicate_digests = (
        windows.groupBy("digest").agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    return _windows_to_runs(
        attach(windows, duplicate_digests, "digest", "left_semi"), window
    )


def _windows_to_runs(windows: DataFrame, window: int) -> DataFrame:
    """Merge a segment's consecutive windows, so each copy gets one row per run, not per window.

    The collected list is bounded, since a segment has at most ``window`` windows.
    """
    starts = F.col("firsts")
    first_starts = F.filter(
        starts, lambda start, i: ~F.get(starts, i - 1).eqNullSafe(start - 1)
    )
    last_starts = F.filter(
        starts, lambda start, i: ~F.get(starts, i + 1).eqNullSafe(start + 1)
    )
    runs = F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("first"), (last + window).alias("end")
        ),
    )
    return (
        windows.groupBy(*_VARIANT_KEYS)
        .agg(F.sort_array(F.collect_list("first")).alias("firsts"))
        .select(*_VARIANT_KEYS, F.inline(runs))
    )


def _remove_spans(content: Column, runs: Column, whole_characters: bool) -> Column:
    """Return the merged spans and remaining bytes, given sorted runs as [start, end, start, ...]."""
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove_runs(texts: pa.Array, all_runs: pa.Array) -> pa.Array:
        has_runs = all_runs.is_valid()
        all_spans = [[] for _ in range(len(texts))]
        remainders = []
        for row in pc.indices_nonzero(has_runs).to_pylist():
            data = texts[row].as_py()
            spans = _merge_overlapping_runs(
                data, all_runs[row].values.to_numpy().tolist(), whole_characters
            )
            gaps = pairwise([(0, 0), *spans, (len(data), len(data))])
            remainders.append(
                b"".join(data[start:end] for (_, start), (end, _) in gaps)
            )
            all_spans[row] = spans
        deduplicated = pc.replace_with_mask(
            texts, has_runs, pa.array(remainders, texts.type)
        )
        return pa.StructArray.from_arrays(
            [pa.array(all_spans, span_type), deduplicated], ["spans", "kept"]
        )

    # Mark the UDF nondeterministic to prevent predicate pushdown, which would evaluate it twice.
    remove_runs_udf = F.arrow_udf(
        remove_runs, "spans array<struct<start: int, end: int>>, kept binary"
    )
    return remove_runs_udf.asNondeterministic()(content, runs)


def _merge_overlapping_runs(
    data: bytes, runs: list[int], whole_characters: bool
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent runs into spans."""
    spans = []
    for start, end in zip(runs[0::2], runs[1::2], strict=True):
        while whole_characters and start and data[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans
