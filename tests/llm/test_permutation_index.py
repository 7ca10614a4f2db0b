import math

import numpy as np
import pytest

from gridtally.llm import queries
from gridtally.llm.permutation_index import build_index, search
from gridtally.sources.tables import Tables
from tests.llm.brute_force import top_k_by_inner_product
from tests.support import to_multiset, make_df, table_folder

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, ids: np.ndarray, vectors: np.ndarray) -> float:
    """Return mean recall@20, asserting that ranks and scores are exact."""
    recalls = []
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    for query_id, neighbours in (
        result.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    ):
        inner_products = (
            vectors[[index_by_id[vec_id] for vec_id in neighbours.vec_id]]
            @ vectors[index_by_id[query_id]]
        )
        assert (
            list(neighbours["rank"]) == list(range(1, 21))
            and neighbours.score.is_monotonic_decreasing
        )
        assert list(neighbours.score) == pytest.approx(inner_products, rel=1e-12)
        recalls.append(
            neighbours.vec_id.isin(
                top_k_by_inner_product(ids, vectors, index_by_id[query_id], 20)
            ).mean()
        )
    return np.mean(recalls)


@pytest.mark.parametrize(
    "kind", ["even", "uneven lengths", "off centre", "a third equal"]
)
def test_recall_is_high_when_reranking_few_candidates(spark, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0.7 * (kind == "off centre"), size=(16_000, 48))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (len(vectors), 1))
    if kind == "a third equal":
        vectors[::3] = vectors[0]
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors))
    result = search(build_index(df), df.where("vec_id % 100 = 0"), block_rows=100)
    assert compute_recall(result, np.arange(len(vectors)), vectors) >= 0.9


def test_handles_edge_case_rows_and_ties(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0]), (4, [3.0])],
    )
    df = df.selectExpr("*", "0 as vector", "0 as shard", "0 as block", "0 as score")
    result = search(build_index(df), df.where("vec_id = 1 or vec_id > 4"))
    assert to_multiset(result) == to_multiset(
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    )


def test_handles_empty_input(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df).collect() == []
    assert search(build_index(single_row_df), empty_df).collect() == []


def test_query_returns_neighbours_for_every_twentieth_id(spark):
    folder = table_folder("sf0.1")
    embeddings = Tables(spark, folder)["embeddings"].toArrow().to_pandas()
    result = queries.nearest_neighbours(spark, folder)
    assert to_multiset(result.select("query_id")) == {
        (vec_id,): 20 for vec_id in embeddings.vec_id if vec_id % 20 == 0
    }
    assert (
        compute_recall(
            result,
            embeddings.vec_id.to_numpy(),
            np.stack(embeddings.embedding).astype(float),
        )
        >= 0.9
    )
