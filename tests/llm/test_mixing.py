from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.mixing import (
    cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    mix,
    plan_mix,
    compute_source_targets,
)
from tests.llm.brute_force import tokenize
from tests.llm.corpora import EDGE_CASE_ROWS, NO_COALESCE_CONF, max_partition_share
from tests.support import to_multiset, make_df

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize("sizes", [[900, 400, 80, 80, 80, 33, 7, 0], [5] * 8])
def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities(sizes):
    rng = np.random.default_rng(0)
    initial_probabilities = [0.3, 0.9, 0.5, 0.1, 1.0, 0.6, 0.0, 0.45]
    outcomes = []
    for _ in range(4000):
        probabilities = list(initial_probabilities)
        undecided = run_flight_phase(probabilities, sizes, rng.random(8).tolist())
        assert undecided == [
            unit for unit, p in enumerate(probabilities) if p not in (0, 1)
        ]
        assert len(undecided) <= 2
        outcomes.append(probabilities)
    assert np.sum(outcomes, axis=1) == pytest.approx(sum(initial_probabilities))
    assert np.dot(outcomes, sizes) == pytest.approx(
        np.dot(initial_probabilities, sizes)
    )
    assert np.mean(outcomes, axis=0) == pytest.approx(initial_probabilities, abs=0.03)


def test_landing_phase_minimizes_word_count_error():
    probabilities = [0.4, 0.4, 1.0]
    run_landing_phase(probabilities, [100, 70, 9])
    assert probabilities == [0, 1, 1]


@pytest.mark.parametrize(
    ("share", "targets"),
    [(1, [30, 600, 370, 0]), (0.008, [5, 2, 1, 0]), (9, [30, 600, 2370, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, share, targets):
    rows = [("a", 10, 5.0), ("b", 200, 2.0), ("c", 790, 1.0), ("d", 0, 5.0)]
    sources = make_df(spark, "source string, source_size long, weight double", rows)
    result = compute_source_targets(sources, share, 3).orderBy("source").collect()
    assert [row.target for row in result] == pytest.approx(targets)


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["", "B", "a", "a10", "a2", "Ａ", "😀", None]
    weights = cyclic_weights(
        make_df(spark, "source string", zip(names[::-1] * 2)), [5, 2, 1]
    )
    assert dict(weights.collect()) == dict(zip(names, [5, 2, 1] * 3))


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('word ', int(pmod(hash(id), 200)))").alias("text"),
        F.expr("if(id % 3 = 0, string(id % 9), 'hot')").alias("source"),
    )
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("hot", 3.0), ("0", 5.0), ("3", 1.0), ("absent", 9.0)]
    )
    plan = plan_mix(docs, weights, block_rows=24).toArrow().to_pandas()
    for source, rows in plan.groupby("source"):
        rate = rows.target.iloc[0] / rows["size"].sum()
        assert (rate == 0, rate == 3) == (source == "6", source == "0")
        assert set(rows.copies) <= {np.floor(rate), np.ceil(rate)}
        assert abs(rows.copies @ rows["size"] - rows.target.iloc[0]) <= 100
        assert abs(rows.copies.sum() - rate * len(rows)) < 2

    repartitioned_plan = plan_mix(docs.repartition(7), weights, block_rows=24)
    assert to_multiset(repartitioned_plan.select("doc_id", "copies")) == to_multiset(
        zip(plan.doc_id, plan.copies)
    )


def test_copies_of_hot_row_are_spread_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    docs = spark.range(45_000).selectExpr(
        "if(id % 3 = 0, 0, id) as doc_id",
        "'two words' as text",
        "string(id % 3 = 0) as source",
    )
    mixed_df = mix(
        docs, make_df(spark, WEIGHTS_SCHEMA, [("true", 4.0), ("false", 1.0)])
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "true": 36_000,
        "false": 9_000,
    }
    assert max_partition_share(mixed_df) < 0.15


def test_edge_case_rows_are_replicated_as_planned(odd):
    weights = cyclic_weights(odd, [5, 2, 1])
    planned_copies = Counter()
    for row in plan_mix(odd, weights).collect():
        assert row.copies <= 3 * row.rows
        planned_copies[row.doc_id, row.size] += row.copies
    mixed_rows = mix(odd, weights).collect()
    assert set(mixed_rows) <= set(odd.collect())
    assert (
        Counter((row.doc_id, len(tokenize(row.text))) for row in mixed_rows)
        == planned_copies
    )


def test_handles_empty_input(empty):
    assert mix(empty, cyclic_weights(empty, [1])).collect() == []


def test_query_preserves_rows_and_allocates_full_word_budget(spark, odd, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc[0], len(tokenize(doc[1]))) for doc in EDGE_CASE_ROWS
    )
    assert all(row.taken in {copies * row.size for copies in range(4)} for row in rows)
    sizes, targets = zip(*{(row.source_size, row.target) for row in rows})
    assert sum(targets) == pytest.approx(sum(sizes))
