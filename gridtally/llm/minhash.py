"""MinHash sketches of word shingles and locality-sensitive hashing (LSH) with tensored banding.

Standard banding needs separate minhashes for every hash table. Here the minhashes form a few *half
keys*, and every pair of half keys is the key of one table (Andoni and Indyk, "Efficient algorithms
for substring near neighbor problem", 2006). By default, 128 minhashes give 496 tables of eight
minhashes each, which would otherwise take 3,968.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridtally.common.joins import attach
from gridtally.common.scratch import materialize
from gridtally.llm.arrays import split_batches, mix64, hash_words
from gridtally.llm.workspace import Store

_PARITY_WORDS = 16
_SHINGLE_BATCH_SIZE = 1024
# Frequent words can make a few of a node's half keys hot; this many indicates near-duplicates.
_HOT_HALF_KEY_THRESHOLD = 8


class Banding(NamedTuple):
    """LSH parameters: half keys per sketch (``halves``) and minhashes per half key (``rows``)."""

    halves: int = 32
    rows: int = 4
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets share fewer than two half keys, so no bucket."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )


def sketch(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``digest``, ``halves`` and ``parity``.

    Each shingle flips one parity bit, so the Hamming distance between two parity sketches is a
    lower bound on the size of the sets' symmetric difference.
    """
    rng = np.random.default_rng(banding.seed)
    multipliers = rng.integers(
        0, 1 << 32, banding.halves * banding.rows, np.uint32
    ) | np.uint32(1)
    passthrough_schema = texts.drop("text").schema

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = _shingle_sets(chunk["text"], width)
            signatures = np.array(
                [_minhashes(shingles, multipliers) for shingles in shingle_sets]
            )
            half_keys = mix64(np.arange(1, banding.halves + 1, dtype=np.uint64))
            for row in range(banding.rows):
                half_keys = mix64(half_keys + signatures[:, row :: banding.rows])
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in passthrough_schema.names},
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                    "halves": list(half_keys.view(np.int64)),
                    "parity": [_parity_sketch(shingles) for shingles in shingle_sets],
                }
            )

    sketch_schema = "size long, digest binary, halves array<long>, parity array<long>"
    return texts.mapInArrow(
        sketch_batches, f"{passthrough_schema.toNullable().toDDL()}, {sketch_schema}"
    )


def build_shingle_index(texts: DataFrame, width: int) -> DataFrame:
    """Build an inverted index from shingle (``it``) to ``nodes`` and their ``sizes``, per ``pack``.

    ``pack`` identifies a chunk of texts that a task processes at once, so a common shingle yields
    few rows, each of bounded size. ``roster`` is a fingerprint of the nodes that can be combined
    across chunks with XOR.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = _shingle_sets(chunk["text"], width)
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            shingles = np.concatenate(shingle_sets)
            order = np.argsort(shingles)
            row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
            unique_shingles, starts = np.unique(shingles[order], return_index=True)
            offsets = np.append(starts, len(row_indices)).astype(np.int32)
            yield pa.record_batch(
                {
                    "pack": np.full(len(unique_shingles), chunk["node"][0].as_py()),
                    "it": unique_shingles.view(np.int64),
                    "nodes": pa.ListArray.from_arrays(
                        offsets, chunk["node"].take(row_indices)
                    ),
                    "sizes": pa.ListArray.from_arrays(offsets, sizes[row_indices]),
                    "roster": np.bitwise_xor.reduceat(
                        chunk["mark"].to_numpy()[row_indices], starts
                    ),
                }
            )

    return texts.select("node", F.xxhash64("node").alias("mark"), "text").mapInArrow(
        build_postings,
        "pack long, it long, nodes array<long>, sizes array<long>, roster long",
    )


def find_candidate_buckets(
    sketches: DataFrame, crowd: int = 64, store: Store = materialize
) -> DataFrame:
    """Return one row per ``node`` and shared LSH ``bucket``, with the bucket size ``n``.

    A half key unique to one node cannot be part of a shared key, so it is not paired. Similar sets
    collide in hundreds of tables, so buckets with identical members are deduplicated.

    In a cluster of more than ``crowd`` near-duplicates, each would still fall into hundreds of large
    buckets. A half key held mostly by such nodes is therefore used as a bucket on its own, which is
    a superset of every bucket it would have been paired into.
    """
    half_keys = store(_find_shared_half_keys(sketches, crowd)).select(
        "node", "in_crowd", F.explode("halves").alias("half")
    )
    hot_node_ratios = half_keys.groupBy("half").agg(
        F.avg(F.col("in_crowd").cast("int")).alias("share")
    )
    unpaired_keys = store(hot_node_ratios.filter("share >= 0.5").select("half"))
    later_half_keys = F.slice("halves", F.col("pos") + 2, F.size("halves"))
    bucket_keys = (
        half_keys.join(unpaired_keys, "half", "left_anti")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .select("node", "halves", F.posexplode("halves").alias("pos", "left"))
        .select("node", "left", F.explode(later_half_keys).alias("right"))
        .select("node", F.xxhash64("left", "right").alias("bucket"))
        .union(
            half_keys.join(unpaired_keys, "half", "left_semi").select("node", "half")
        )
    )
    buckets = (
        bucket_keys.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("roster"))
        .filter("n > 1")
        .groupBy("n", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return attach(bucket_keys, buckets.drop("roster"), "bucket")


def may_be_similar(left: Column, right: Column, percent: int) -> Column:
    """Return false only if sizes and parities prove a Jaccard similarity below ``percent``."""
    hamming_distance = sum(
        F.bit_count(left["parity"][word].bitwiseXOR(right["parity"][word]))
        for word in range(_PARITY_WORDS)
    )
    min_difference = F.greatest(hamming_distance, F.abs(left["size"] - right["size"]))
    return min_difference * (100 + percent) <= (left["size"] + right["size"]) * (
        100 - percent
    )


def _find_shared_half_keys(sketches: DataFrame, crowd: int) -> DataFrame:
    """Collect each node's shared half keys as ``halves``, setting ``in_crowd`` if many are hot."""
    half_keys = sketches.select("node", F.explode("halves").alias("half"))
    is_hot_node = F.count_if(F.col("count") > crowd) >= _HOT_HALF_KEY_THRESHOLD
    return (
        attach(half_keys, half_keys.groupBy("half").count().filter("count > 1"), "half")
        .groupBy("node")
        .agg(F.collect_list("half").alias("halves"), is_hot_node.alias("in_crowd"))
        .filter(F.size("halves") > 1)
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted unique shingle hashes per text; a text under ``width`` words is one shingle."""
    hashes, offsets = hash_words(texts)
    shingle_sets = []
    for start, end in pairwise(offsets):
        words = shingles = hashes[start:end]
        for shift in range(1, min(width, len(words))):
            shingles = mix64(shingles[:-1]) + words[shift:]
        ordered = np.sort(mix64(shingles))
        shingle_sets.append(
            np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
        )
    return shingle_sets


def _minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    signature = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    values = shingles.astype(np.uint32)[:, None]
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            (values[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(0),
            out=signature,
        )
    return signature


def _parity_sketch(shingles: np.ndarray) -> np.ndarray:
    num_bits = 64 * _PARITY_WORDS
    parity_bits = (
        np.bincount(shingles.view(np.int64) % num_bits, minlength=num_bits) & 1
    )
    return np.packbits(parity_bits.astype(bool)).view(np.int64)
