"""Approximate maximum inner product search (MIPS) using a permutation index.

Vectors with similar directions rank a set of pivots similarly. Each vector is added, with the
pivot's rank, to the posting lists of its nearest pivots. A query probes the posting lists of its own
nearest pivots, ranks candidates by Spearman's footrule, and reranks the best by exact inner product
(Amato and Savino, "Approximate similarity search in metric spaces using inverted files", 2008).

The index is sharded by id rather than by pivot, so duplicate vectors do not cause data skew.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.llm.arrays import sizes_to_offsets

_SAMPLE_PER_PIVOT = 4
_VECTOR_BATCH_SIZE = 256


class PermutationIndex(NamedTuple):
    """Unit-length pivots and a materialised table of shard, vec_id, vector and ``nearest`` pivots."""

    pivots: np.ndarray
    entries: DataFrame
    shards: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return vec_id and the embedding as a double-precision ``vector`` for each valid row.

    Drops null ids, and vectors that are null, empty or zero or have a null or non-finite component.
    Deduplicates by id, keeping the lexicographically smallest vector.
    """
    vectors = embeddings.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return (
        vectors.filter(
            F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def build_index(
    embeddings: DataFrame,
    num_pivots: int = 1024,
    prefix_length: int = 64,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index each vector from ``select_valid_vectors`` by its ``prefix_length`` nearest pivots.

    Pivots are chosen by farthest-point sampling from a sample of four times as many vectors.
    Shorter vectors are treated as zero-padded.
    """
    vectors = materialize(select_valid_vectors(embeddings))
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(_SAMPLE_PER_PIVOT * num_pivots)
        .toArrow()
    )
    pivots = _farthest_point_sample(
        _to_padded_matrix(sample.sort_by("vec_id")["vector"].combine_chunks()),
        num_pivots,
    )

    def find_nearest_pivots(batch: pa.Array) -> pa.Array:
        blocks = (
            batch[start:][:_VECTOR_BATCH_SIZE]
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE)
        )
        prefixes = [
            _rank_pivots(_to_padded_matrix(block), pivots)[:, :prefix_length].astype(
                np.int32
            )
            for block in blocks
        ]
        return pa.array(list(np.concatenate(prefixes)))

    entries = vectors.withColumns(
        {
            "shard": F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int"),
            "nearest": F.arrow_udf(find_nearest_pivots, "array<int>")("vector"),
        }
    )
    return PermutationIndex(pivots, materialize(entries), num_shards)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    count: int = 20,
    num_probes: int = 512,
    num_candidates: int = 640,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``count`` matches, excluding itself: query_id, rank, vec_id and score.

    A query probes the posting lists of its ``num_probes`` nearest pivots. In each shard, the top
    ``num_candidates`` by footrule, including ties at the cutoff, get an exact ``score``. Score ties
    are broken by id. Queries dropped by ``select_valid_vectors`` produce no rows. Each task holds
    one shard and one block of about ``block_rows`` queries.
    """
    valid_queries = materialize(select_valid_vectors(queries))
    num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
    valid_queries = valid_queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int").alias("block"),
        "*",
    )
    entries = index.entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    pivots = index.pivots
    id_type = entries.schema["vec_id"].dataType.simpleString()

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_indices, match_indices, scores = _search_shard(
            shard, block, pivots, count, num_probes, num_candidates
        )
        ids = {
            "query_id": block["vec_id"].take(query_indices),
            "vec_id": shard["vec_id"].take(match_indices),
        }
        return pa.table({**ids, "score": scores})

    matches = (
        entries.groupBy("shard", "block")
        .cogroup(valid_queries.groupBy("shard", "block"))
        .applyInArrow(
            search_shard, f"query_id {id_type}, vec_id {id_type}, score double"
        )
        .filter("query_id != vec_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    pivots: np.ndarray,
    count: int,
    num_probes: int,
    num_candidates: int,
) -> list[np.ndarray]:
    """Return the query indices, shard row indices and inner products of the top matches.

    Keeps one extra match per query, since a query may match itself.
    """
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard):
        combined = _to_padded_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
        )
        vectors = combined[: len(shard)]
        queries = combined[len(shard) :]
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        cutoff = len(shard) - min(max(num_candidates, count + 1), len(shard))
        nearest_pivots = (
            shard["nearest"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        for query_idx, similarity in enumerate(
            _footrule_similarity(nearest_pivots, queries, pivots, num_probes)
        ):
            # The footrule only reflects the angle, but the inner product also scales with the norm.
            approx_scores = similarity * norms
            candidates = np.flatnonzero(
                approx_scores >= np.partition(approx_scores, cutoff)[cutoff]
            )
            scores = (vectors[candidates] * queries[query_idx]).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[: count + 1]
            matches.append(
                (np.full(len(top_k), query_idx), candidates[top_k], scores[top_k])
            )
    return [np.concatenate(column) for column in zip(*matches, strict=True)]


def _footrule_similarity(
    nearest_pivots: np.ndarray, queries: np.ndarray, pivots: np.ndarray, num_probes: int
) -> Iterator[np.ndarray]:
    """Yield, per query, a random ranking's expected footrule distance minus each vector's.

    The footrule distance sums the absolute differences between a vector's and the query's ranks
    over the vector's indexed pivots. Unprobed pivots take the first rank after the probed ones.
    """
    prefix_length = nearest_pivots.shape[1]
    num_probes = min(num_probes, len(pivots))
    rows, ranks = np.divmod(
        np.argsort(nearest_pivots.ravel(), kind="stable"), prefix_length
    )
    bounds = pairwise(
        sizes_to_offsets(np.bincount(nearest_pivots.ravel(), minlength=len(pivots)))
    )
    posting_lists = [(rows[start:end], ranks[start:end]) for start, end in bounds]

    rank_diffs = np.abs(
        np.arange(prefix_length)[:, None]
        - np.minimum(np.arange(len(pivots) + 1), num_probes)
    )
    gains = (rank_diffs[:, -1:] - rank_diffs[:, :-1]).astype(np.int32)
    random_baseline = gains.mean(axis=1).sum()
    for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
        order = _rank_pivots(queries[start : start + _VECTOR_BATCH_SIZE], pivots)
        query_ranks = np.argsort(order, axis=1).T
        totals = np.zeros((len(nearest_pivots), len(order)), np.int32)
        for pivot in np.unique(order[:, :num_probes]):
            posting_rows, posting_ranks = posting_lists[pivot]
            totals[posting_rows] += gains.take(query_ranks[pivot], axis=1).take(
                posting_ranks, axis=0
            )
        for total in np.ascontiguousarray(totals.T):
            yield total - random_baseline


def _rank_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pivot indices for each vector, sorted by increasing angle."""
    common_dims = min(vectors.shape[1], pivots.shape[1])
    return np.argsort(-(vectors[:, :common_dims] @ pivots[:, :common_dims].T), axis=1)


def _farthest_point_sample(sample: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` unit vectors, each the farthest from those already selected."""
    unit_vectors = sample / np.hypot.reduce(sample, axis=1, initial=0, keepdims=True)
    max_similarity = np.full(len(sample), -np.inf)
    selected = []
    for _ in range(min(count, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the length of the longest."""
    sizes = vectors.value_lengths().to_numpy()
    mask = np.arange(sizes.max(initial=0)) < sizes[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix
