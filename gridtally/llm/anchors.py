"""Split texts into overlapping segments so that identical windows share a grouping key.

A window's *anchor* is the hash of its minimizer (the n-gram with the lowest hash), which depends
only on the window's own bytes. A *segment* is a maximal run of windows that share a minimizer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from gridtally.llm.arrays import split_batches, mix64, flatten_text_bytes

# Longer than a line of boilerplate, which would otherwise give unrelated segments the same anchor.
_GRAM_BYTES = 100

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15


def segment_by_anchor(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Split each (key, text) row into segments: key, start, length, anchor and ``content`` hash.

    Every window of ``window_size`` bytes belongs to exactly one segment; shorter texts have none.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            data, offsets = flatten_text_bytes(chunk["text"])
            if len(data) < window_size:
                continue
            text_indices, starts, ends, anchors = _compute_segments(
                data, offsets, window_size
            )
            view = memoryview(data)
            hashes = (
                xxh3_64_intdigest(view[start:end])
                for start, end in zip(starts, ends, strict=True)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(text_indices),
                    "start": (starts - offsets[text_indices]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "content": np.fromiter(hashes, np.uint64, len(starts)).view(
                        np.int64
                    ),
                }
            )

    return texts_df.mapInArrow(
        segment_batches, "key binary, start int, length int, anchor long, content long"
    )


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor of each segment of the concatenated texts."""
    run_starts, anchors = _find_anchor_runs(data, window_size)
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate((run_starts, offsets[:-1], start_limits)))
    starts, stops = boundaries[:-1], boundaries[1:]
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (starts < stops) & (starts < start_limits[text_indices])
    run_indices = np.searchsorted(run_starts, starts[is_valid], "right") - 1
    return (
        text_indices[is_valid],
        starts[is_valid],
        stops[is_valid] + window_size - 1,
        anchors[run_indices],
    )


def _find_anchor_runs(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer position changes, and each minimizer's hash.

    Ties are broken by taking the leftmost n-gram.
    """
    ngram_size = min(_GRAM_BYTES, (window_size + 1) // 2)
    position_mask = np.uint64(0xFFFFFFFF)
    runs = []
    for offset in range(0, len(data) - window_size + 1, _CHUNK_BYTES):
        chunk = data[offset : offset + _CHUNK_BYTES + window_size - 1].astype(np.uint64)
        hashes = mix64(
            _rolling_reduce(chunk, ngram_size, lambda left, right: mix64(left) + right)
        )
        packed_keys = (hashes & ~position_mask) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _rolling_reduce(
            packed_keys, window_size - ngram_size + 1, np.minimum
        )
        run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        positions = (minimizers[run_starts] & position_mask).astype(np.int64)
        runs.append((offset + run_starts, offset + positions, hashes[positions]))
    run_starts, positions, anchors = map(np.concatenate, zip(*runs, strict=True))
    is_new_run = np.diff(positions, prepend=-1) != 0
    return run_starts[is_new_run], anchors[is_new_run]


def _rolling_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the span at each step."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
