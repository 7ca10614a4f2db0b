"""Compute Burrows-Wheeler transforms (BWTs) of shards and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014).
As in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), the pass
that first separates two adjacent suffixes gives their longest common prefix (LCP) length, and
each pass skips blocks that cannot change.

A shard is an array of 16-bit symbols: each byte plus one, with ``END`` terminating every string.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

END = 0

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


class MergedSuffixes(NamedTuple):
    """The suffixes of all shards in merged sort order.

    ``interleave`` holds each suffix's row index in the concatenated shard BWTs. ``common`` is the
    LCP array: the length of the prefix that each suffix shares with the previous one.
    """

    interleave: np.ndarray
    common: np.ndarray


def transform(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a shard."""
    suffix_array = _build_suffix_array(shard)
    return shard[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], max_depth: int) -> MergedSuffixes:
    """Sort all suffixes by their first ``max_depth`` symbols, using only the BWTs.

    After pass ``h`` the interleave consists of blocks of suffixes that share ``h + 1`` symbols.
    Each pass stably sorts rows by their preceding symbol, which orders the suffixes that are one
    symbol longer. A block can split only if its source block under the LF mapping has just split,
    so only those rows are sorted. LCPs stop at the end of a string and are capped at ``max_depth``.
    """
    symbols = np.concatenate(bwts)
    lf_mapping = _last_to_first(bwts)
    sorted_rows = np.argsort(symbols, kind="stable")
    interleave = lf_mapping[sorted_rows]
    is_boundary = _mark_run_starts(symbols[sorted_rows]) | (symbols[sorted_rows] == END)
    lcp = np.where(is_boundary, 0, max_depth)
    block_starts = np.empty_like(interleave)
    block_starts[interleave] = _forward_fill_runs(np.arange(len(symbols)), is_boundary)

    active_rows = interleave
    for depth in range(1, max_depth):
        prev_symbols = symbols[active_rows]
        sorted_rows = active_rows[
            prev_symbols.argsort(kind="stable")[
                len(active_rows) - np.count_nonzero(prev_symbols) :
            ]
        ]
        if not len(sorted_rows):
            break
        target_rows = lf_mapping[sorted_rows]
        target_blocks = block_starts[target_rows]
        is_group_start = _mark_run_starts(target_blocks)
        is_boundary = _mark_run_starts(block_starts[sorted_rows]) | is_group_start
        group_starts = is_group_start.nonzero()[0]
        group_ids = is_group_start.cumsum() - 1
        splits = (is_boundary ^ is_group_start).nonzero()[0]
        group_shifts = target_blocks[group_starts] - group_starts
        lcp[splits + group_shifts[group_ids[splits]]] = depth

        has_split = np.zeros(len(group_starts), bool)
        has_split[group_ids[splits]] = True
        selected = has_split[group_ids].nonzero()[0]
        active_rows = target_rows[selected]
        positions = selected + group_shifts[group_ids[selected]]
        interleave[positions] = active_rows
        block_starts[active_rows] = _forward_fill_runs(positions, is_boundary[selected])
    return MergedSuffixes(interleave, lcp)


def _last_to_first(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row in its shard whose suffix starts one symbol earlier (LF mapping)."""
    lf_mapping = np.empty(sum(map(len, bwts)), np.int64)
    offset = 0
    for symbols in bwts:
        lf_mapping[offset + np.argsort(symbols, kind="stable")] = np.arange(
            offset, offset + len(symbols)
        )
        offset += len(symbols)
    return lf_mapping


def _build_suffix_array(shard: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(shard)
    padded = np.concatenate((shard + 1, np.zeros(_SYMBOLS_PER_KEY, np.int64)))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    tied = positions = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        order = keys.argsort()
        tied = tied[order]
        is_run_start = _mark_run_starts(keys[order])
        suffix_array[positions] = tied
        rank[tied] = _forward_fill_runs(positions, is_run_start) + 1
        still_tied = (~(is_run_start & np.append(is_run_start[1:], True))).nonzero()[0]
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + prefix_length, size)]
        prefix_length *= 2
    return suffix_array


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _forward_fill_runs(
    sorted_values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Forward-fill each run with its first value. Values must be in ascending order."""
    return np.maximum.accumulate(sorted_values * is_run_start)
