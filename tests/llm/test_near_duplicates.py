from itertools import combinations

import numpy as np
import pytest

from gridtally.llm import near_duplicates, queries
from gridtally.llm.minhash import Banding, find_candidate_buckets, sketch
from gridtally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gridtally.sources.tables import Tables
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpora import make_documents, replace_random_words, generate_text
from tests.support import to_multiset, table_folder


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def collect_groups(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def test_handles_threshold_boundary_short_texts_and_transitive_matches(spark):
    texts = [
        make_numbered_words(0, 11),
        make_numbered_words(0, 9).upper(),
        make_numbered_words(0, 101, "v"),
        make_numbered_words(0, 80, "v"),
    ]
    texts += ["one", " ONE\n", "Éte", "éte", "", ""]
    texts += [
        make_numbered_words(step * 10, step * 10 + 101, "c")
        for step in (4, 0, 6, 2, 1, 5, 3)
    ]
    groups = collect_groups(
        near_duplicate_groups(make_documents(spark, texts), width=2)
    )
    assert [groups[doc_id][1] for doc_id in range(17)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        *[10] * 7,
    ]
    assert [groups[doc_id][0] for doc_id in (0, 1, 4, 8)] == [10, 8, 1, 0]


@pytest.mark.parametrize("crowd", [2, 20, 1000])
def test_groups_borderline_duplicates_and_boilerplate_for_any_hot_bucket_threshold(
    spark, crowd
):
    texts = [
        replace_random_words(generate_text(0, 150), 2 + seed % 9, seed)
        for seed in range(90)
    ]
    texts += [
        replace_random_words(text, 1 + seed % 8, -seed)
        for seed, text in enumerate(texts[:40], 1)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, 9 + seed % 20)}"
        for seed in range(100, 190)
    ]
    result = near_duplicate_groups(
        make_documents(spark, texts).repartition(3), width=2, crowd=crowd
    )
    expected = find_near_duplicate_groups(dict(enumerate(texts)), 2)
    assert 20 < len({component_id for _, component_id in expected.values()}) < 150
    assert collect_groups(result) == expected


def test_bucket_collision_rate_matches_banding_probability(spark):
    texts = [
        make_numbered_words(i % 2 * 10, i % 2 * 10 + 40, f"p{i // 2}_")
        for i in range(2000)
    ]
    banding = Banding(halves=12, rows=4)
    sketches = sketch(
        make_documents(spark, texts).withColumnRenamed("doc_id", "node"), 1, banding
    )
    collision_rate = find_candidate_buckets(sketches).select(
        "node"
    ).distinct().count() / len(texts)
    assert collision_rate == pytest.approx(
        1 - banding.miss_chance(30 / 50), abs=4 * np.sqrt(0.25 / 1000)
    )
    assert Banding().miss_chance(0.8) < 2e-6


def test_shared_passage_shingles_collapse_into_one_bucket(spark):
    texts = [
        f"{make_numbered_words(0, 95)} {make_numbered_words(0, 5, f'own{i}_')}"
        for i in range(30)
    ]
    candidates = make_documents(spark, texts).selectExpr(
        "doc_id as node", "doc_id as part", "text"
    )
    buckets = near_duplicates._bucket_by_rare_shingles(
        candidates, 1, 80, lambda df: df
    ).filter("early")
    assert list(to_multiset(buckets.select("bucket")).values()) == [len(texts)]


def test_buckets_per_node_are_bounded_by_half_key_count_in_large_cluster(spark):
    texts = [
        replace_random_words(generate_text(0, 150), 2, seed) for seed in range(400)
    ]
    sketches = sketch(
        make_documents(spark, texts).withColumnRenamed("doc_id", "node"), 5, Banding()
    )
    bucket_counts = to_multiset(find_candidate_buckets(sketches).select("node"))
    assert len(bucket_counts) == len(texts)
    assert max(bucket_counts.values()) <= Banding().halves


def test_nodes_with_two_matching_half_keys_share_a_bucket_under_skew(spark):
    texts = [
        replace_random_words(generate_text(0, 150), 1 + seed % 30, seed)
        for seed in range(150)
    ]
    texts += [
        replace_random_words(text, 9, -seed) for seed, text in enumerate(texts[:60], 1)
    ]
    sketches = sketch(
        make_documents(spark, texts).withColumnRenamed("doc_id", "node"), 2, Banding()
    )
    half_keys = {row.node: set(row.halves) for row in sketches.collect()}
    buckets = {node: set() for node in half_keys}
    for row in find_candidate_buckets(sketches, crowd=20).collect():
        buckets[row.node].add(row.bucket)
    candidate_pairs = [
        (a, b)
        for a, b in combinations(half_keys, 2)
        if len(half_keys[a] & half_keys[b]) > 1
    ]
    assert candidate_pairs and all(buckets[a] & buckets[b] for a, b in candidate_pairs)


def test_handles_edge_case_rows(odd):
    groups = near_duplicate_groups(odd).select("doc_id", "component_id", "kept")
    canonical_rows = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 3, 4, 5, 5, 6, 6, None, None, -7, 2**62, 8, 9)
    ]
    assert to_multiset(groups) == to_multiset([*canonical_rows, (None, 6, False)])
    dropped = to_multiset(odd) - to_multiset(drop_near_duplicates(odd))
    assert to_multiset(row[:2] for row in dropped.elements()) == to_multiset(
        [(5, generate_text(1, 120)), (None, generate_text(2, 90))]
    )


def test_handles_empty_input(empty):
    assert drop_near_duplicates(empty).collect() == []


def test_query_matches_brute_force(spark):
    folder = table_folder("sf0.01")
    texts = dict(Tables(spark, folder)["documents"].select("doc_id", "text").collect())
    assert collect_groups(
        queries.near_duplicates(spark, folder)
    ) == find_near_duplicate_groups(texts, 2)
