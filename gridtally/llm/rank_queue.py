"""Vectorised byte-pair encoding (BPE) of pre-tokens, using a bucket priority queue keyed by rank.

The tokens within the pre-tokens form a doubly linked list. Each mergeable adjacent pair is queued in
the bucket for its rank. A hierarchical bitmap of 64-bit words tracks non-empty buckets, so finding
the next rank takes one find-first-set per level. Merges never search the queue: stale entries are
skipped when popped (lazy deletion). The cost per byte is thus independent of pre-token length.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtally.llm.arrays import flatten_text_bytes


class Vocabulary(NamedTuple):
    """BPE lookup tables: tokens by rank, single-byte ids, and sorted id pairs with merge ranks."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Self:
        """Build a vocabulary in which two tokens can merge if their concatenation has a rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the ranks must hold every single byte")
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merge_ranks = zip(*merges, (1 << 62, len(tokens)))
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, np.array(pairs), np.array(merge_ranks, np.int32))

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each id pair, or ``len(self.tokens)`` if it cannot merge."""
        keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self.pairs.searchsorted(keys)
        return np.where(
            self.pairs[indices] == keys, self.merged[indices], len(self.tokens)
        )


class RankQueue:
    """A bucket priority queue of linked-list positions, for ranks below ``size``."""

    def __init__(self, size: int):
        self._size = size
        self._buckets = {}
        self._levels = []
        while size > 1 or not self._levels:
            size = (size + 63) >> 6
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks of ``size`` or more."""
        order = ranks.argsort()[: np.count_nonzero(ranks < self._size)]
        ranks, positions = ranks[order], positions[order]
        starts = np.diff(ranks, prepend=-1).nonzero()[0].tolist()
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, None])
        ):
            self._buckets.setdefault(rank, []).append(positions[start:end])
            for bitmap in self._levels:
                rank, bit = divmod(rank, 64)
                bitmap[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and sorted positions."""
        rank = 0
        for bitmap in reversed(self._levels):
            rank = (rank << 6) + (bitmap[rank] & -bitmap[rank]).bit_length() - 1
        index = rank
        for bitmap in self._levels:
            index >>= 6
            bitmap[index] &= bitmap[index] - 1
            if bitmap[index]:
                break
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))


def merge_pre_tokens(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each pre-token as token ids by repeatedly merging its leftmost lowest-rank pair.

    A pre-token that is already in the vocabulary is encoded as a single token.
    """
    sentinel = len(vocabulary.tokens)
    token_ids, boundaries = _initial_token_ids(pre_tokens.cast(pa.binary()), vocabulary)
    positions = np.arange(len(token_ids), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    pair_ranks = vocabulary.rank_of(token_ids, np.roll(token_ids, -1))
    queue = RankQueue(sentinel)
    queue.push(pair_ranks, positions)

    while queue:
        rank, entries = queue.pop()
        valid_entries = entries[pair_ranks[entries] == rank]
        if not len(valid_entries):
            continue
        merge_pos = _drop_overlapping_pairs(valid_entries, next_pos)
        left = prev_pos[merge_pos]
        right = next_pos[merge_pos]
        after_right = next_pos[next_pos[merge_pos]]
        adjacent = (merge_pos[1:] == after_right[:-1]).nonzero()[0] + 1
        left_ids = token_ids[left]
        left[adjacent], left_ids[adjacent] = merge_pos[adjacent - 1], rank
        left_ranks = vocabulary.rank_of(left_ids, rank)
        right_ranks = vocabulary.rank_of(rank, token_ids[after_right])

        # A new lower-rank pair must merge before the rest of this bucket in the same pre-token.
        preempts = np.minimum(left_ranks, right_ranks) < rank
        if preempts.any():
            queue.push(pair_ranks[valid_entries], valid_entries)
            pre_token_idx = boundaries.searchsorted(merge_pos)
            prior_preemptions = preempts.cumsum() - preempts
            can_merge = (
                prior_preemptions
                == prior_preemptions[pre_token_idx.searchsorted(pre_token_idx)]
            )
            merges = np.stack(
                (merge_pos, left, right, after_right, left_ranks, right_ranks)
            )
            merge_pos, left, right, after_right, left_ranks, right_ranks = merges[
                :, can_merge
            ]

        token_ids[merge_pos], token_ids[right], pair_ranks[right] = (
            rank,
            sentinel,
            sentinel,
        )
        next_pos[merge_pos], prev_pos[after_right] = after_right, merge_pos
        pair_ranks[merge_pos], pair_ranks[left] = right_ranks, left_ranks
        changed = np.concatenate(
            (left, merge_pos[:-1][merge_pos[:-1] != left[1:]], merge_pos[-1:])
        )
        queue.push(pair_ranks[changed], changed)

    token_pos = (token_ids != sentinel).nonzero()[0]
    return pa.ListArray.from_arrays(
        token_pos.searchsorted(boundaries).astype(np.int32), token_ids[token_pos]
    )


def _initial_token_ids(
    pre_tokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte-level token ids and the positions of unmergeable sentinels around each pre-token.

    A pre-token that is already in the vocabulary gets its own id, padded with sentinels.
    """
    data, offsets = flatten_text_bytes(pre_tokens)
    sentinel = len(vocabulary.tokens)
    token_ids = vocabulary.byte_ids[data]
    match_ids = (
        pc.index_in(pre_tokens, vocabulary.tokens).fill_null(sentinel).to_numpy()
    )
    token_ids[np.repeat(match_ids != sentinel, np.diff(offsets))] = sentinel
    token_ids[offsets[:-1][match_ids != sentinel]] = match_ids[match_ids != sentinel]
    return np.insert(token_ids, offsets, sentinel), offsets + np.arange(len(offsets))


def _drop_overlapping_pairs(pairs: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each chain of overlapping pairs, starting with the leftmost."""
    overlaps = pairs[1:] == next_pos[pairs[:-1]]
    if not overlaps.any():
        return pairs
    indices = np.arange(len(pairs))
    return pairs[
        (indices - np.maximum.accumulate(indices * np.append(True, ~overlaps))) % 2 == 0
    ]
