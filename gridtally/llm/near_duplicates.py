"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are collapsed into one node. LSH with tensored banding puts similar nodes into
shared buckets, and no bucket is expanded into all its pairs:

1. Each node is compared with the *hub* of each of its buckets, the member with the largest total
   bucket size. This connects a cluster of any size with about one comparison per near-duplicate.
2. If a bucket still spans several components, the nodes outside its largest one are compared with
   the other components. Oversized buckets are first split by the nodes' rarest shingles (prefix
   filtering), which separates documents that share only boilerplate without losing any edges.

Every edge is verified on the full shingle sets, and any two similar nodes that share a bucket end
up in the same connected component.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.common.components import find_connected_components
from gridtally.common.joins import attach
from gridtally.common.scratch import materialize
from gridtally.llm.columns import (
    deduplicate_by_key,
    pack_row,
    row_key,
    text_or_empty,
    unpack_row,
)
from gridtally.llm.minhash import (
    Banding,
    may_be_similar,
    find_candidate_buckets,
    build_shingle_index,
    sketch,
)
from gridtally.llm.workspace import Store, workspace


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    banding: Banding = Banding(),
    crowd: int = 64,
) -> DataFrame:
    """Return doc_id, key (the ``row_key``), n_shingles, component_id and kept for every row.

    Shingles are runs of ``width`` ASCII-lowercased words; a shorter text is a single shingle. Texts
    match if their Jaccard similarity, as a percentage, is at least ``percent``. The default banding
    misses one in a million matches at 80% similarity, and far fewer above that. Buckets with more
    than ``crowd`` nodes are treated as oversized, which affects performance but not the result.

    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the rows with
    that id. A text that is null or has no words matches nothing. Rows that share an id are each
    grouped by their own text. A null id is kept only if its group has no other id.
    """
    texts = docs.select(
        "doc_id", row_key("text").alias("key"), text_or_empty().alias("text")
    )
    with workspace(docs.sparkSession, "near-duplicates") as store:
        sketches = store(sketch(texts, width, banding))
        nodes = store(_deduplicate_sketches(sketches))
        candidates = store(_find_candidates(nodes, texts, crowd, store))
        roots = _cluster_candidates(candidates, width, percent, crowd, store)
        node_components = _with_components(
            nodes.select("node", "digest", "least_id"), roots
        )
        min_ids = node_components.groupBy("part").agg(
            F.min("least_id").alias("component_id")
        )
        components = attach(node_components, min_ids, "part").select(
            "digest", "component_id"
        )
        component_id = F.coalesce("component_id", "doc_id")
        return materialize(
            attach(sketches, components, "digest", "left").select(
                "doc_id",
                "key",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the deduplicated rows kept by ``near_duplicate_groups``, with all their columns."""
    kept_keys = (
        near_duplicate_groups(docs, width, percent)
        .where("kept")
        .select("key")
        .distinct()
    )
    return unpack_row(
        deduplicate_by_key(pack_row(docs, key=row_key("text"))).join(
            kept_keys, "key", "left_semi"
        )
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its sketch, minimum id and one row key."""
    first_values = [
        F.first(name).alias(name) for name in ("key", "size", "halves", "parity")
    ]
    return (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least_id"), *first_values)
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, crowd: int, store: Store
) -> DataFrame:
    """Return the nodes that share a bucket, with their text, ``set`` summary and buckets."""
    node_buckets = (
        find_candidate_buckets(nodes, crowd, store)
        .groupBy("node")
        .agg(
            F.sum("n").alias("company"),
            F.collect_list(F.struct("bucket", "n")).alias("buckets"),
        )
    )
    summaries = nodes.select(
        "node", "key", F.struct("node", "size", "parity").alias("set")
    )
    return deduplicate_by_key(texts.drop("doc_id")).join(
        node_buckets.join(summaries, "node"), "key"
    )


def _cluster_candidates(
    candidates: DataFrame, width: int, percent: int, crowd: int, store: Store
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component."""
    summaries = candidates.select("node", "set")
    members = candidates.select("node", "company", F.inline("buckets"))
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    non_hub_members = store(
        attach(members.drop("company"), hubs, "bucket").where("node != hub")
    )
    hub_pairs = non_hub_members.select("node", "hub").distinct().join(summaries, "node")
    hub_pairs = hub_pairs.join(summaries.toDF("hub", "other_set"), "hub")
    roots = find_connected_components(
        _verify_pairs(hub_pairs, candidates, width, percent)
    )

    unresolved = store(
        _filter_unresolved_buckets(
            _with_components(non_hub_members.where("n > 2"), roots).drop("hub", "root")
        )
    )
    if unresolved.isEmpty():
        return roots
    oversized_bucket_nodes = (
        unresolved.where(F.col("n") > crowd).select("node", "part").distinct()
    )
    prefix_buckets = store(
        _bucket_by_rare_shingles(
            candidates.join(oversized_bucket_nodes, "node"), width, percent, store
        )
    )
    small_buckets = (
        unresolved.where(F.col("n") <= crowd).withColumn("early", F.lit(True)).drop("n")
    )
    pairs = _cross_component_pairs(
        store(
            small_buckets.unionByName(_filter_unresolved_buckets(prefix_buckets)).join(
                summaries, "node"
            )
        )
    )
    edges = _verify_pairs(pairs, candidates, width, percent)
    return find_connected_components(
        edges.unionByName(roots.withColumnRenamed("root", "other"))
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``part``, the root of each node's component."""
    return df.join(roots, "node", "left").withColumn("part", F.coalesce("root", "node"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span several components.

    ``stray`` flags the members outside their bucket's largest component.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "part")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "part")).alias("largest"),
            F.count("*").alias("parts"),
        )
        .where("parts > 1")
    )
    is_outside_largest = (F.col("part") != F.col("largest.part")).alias("stray")
    return attach(members, unresolved_buckets, "bucket").select(
        *members.columns, is_outside_largest
    )


def _bucket_by_rare_shingles(
    candidates: DataFrame, width: int, percent: int, store: Store
) -> DataFrame:
    """Assign each node to one bucket for each of its rarest shingles (its prefix).

    This is the prefix filter of Xiao et al., "Efficient similarity joins for near duplicate
    detection" (2008). The rarest shingle that two similar sets share is in both prefixes, and in the
    shorter ``early`` prefix of the smaller set. Shingles that occur in exactly the same nodes, such
    as those of a common passage, rank together and are collapsed into one representative, with
    their count as ``weight``.
    """

    def select_prefix_shingles(postings: pa.Table) -> pa.Table:
        ranked = postings.sort_by([("n", "descending"), ("it", "descending")])
        row_indices = pc.list_parent_indices(ranked["nodes"]).to_numpy()
        nodes, sizes = (
            pc.list_flatten(ranked[name]).to_numpy() for name in ("nodes", "sizes")
        )
        # Unshared shingles are the rarest, so this is the suffix length at each shared shingle.
        suffix_lengths = (
            pd.Series(ranked["weight"].to_numpy()[row_indices])
            .groupby(nodes)
            .cumsum()
            .to_numpy()
        )
        in_short_prefix = suffix_lengths * (100 + percent) >= 2 * percent * sizes
        members = pa.table(
            {
                "node": nodes,
                "bucket": ranked["it"].take(row_indices),
                "early": in_short_prefix,
            }
        )
        return members.filter(suffix_lengths * 100 >= percent * sizes)

    shingle_index = store(build_shingle_index(candidates, width))
    shingle_groups = (
        shingle_index.groupBy("it")
        .agg(F.sum(F.size("nodes")).alias("n"), F.bit_xor("roster").alias("roster"))
        .where("n > 1")
        .groupBy("n", "roster")
        .agg(F.min("it").alias("it"), F.count("*").alias("weight"))
    )
    return (
        attach(shingle_index.drop("roster"), shingle_groups.drop("roster"), "it")
        .groupBy("pack")
        .applyInArrow(select_prefix_shingles, "node long, bucket long, early boolean")
        .join(candidates.select("node", "part"), "node")
    )


def _cross_component_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``stray`` member's ``set`` with each ``other_set`` from another component.

    Both must be in the same bucket, and at least one of them must be ``early``.
    """
    matching_flags = F.when(F.col("early"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    left = members.where("stray").select(
        "bucket", F.explode(matching_flags).alias("early"), "part", "set"
    )
    right = members.select(left.columns).toDF(
        "bucket", "early", "other_part", "other_set"
    )
    return left.join(right, ["bucket", "early"]).where("part != other_part")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return (node, other) edges for pairs whose exact Jaccard similarity meets ``percent``."""

    def extract_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = []
            for left, right in zip(
                map(extract_shingles, batch["text"]),
                map(extract_shingles, batch["twin"]),
            ):
                overlap = len(left & right)
                is_similar.append(
                    100 * overlap >= percent * (len(left) + len(right) - overlap)
                )
            yield batch.select(["node", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    node_cols = ("set.node", "other_set.node")
    return (
        pairs.where(may_be_similar(F.col("set"), F.col("other_set"), percent))
        .select(
            F.least(*node_cols).alias("node"), F.greatest(*node_cols).alias("other")
        )
        .distinct()
        .join(candidates.select("node", "text"), "node")
        .join(
            candidates.select(
                F.col("node").alias("other"), F.col("text").alias("twin")
            ),
            "other",
        )
        .mapInArrow(filter_similar_pairs, "node long, other long")
    )
