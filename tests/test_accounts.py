"""Tests for sketches, sampling and connected components, validated against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise
from math import ceil

import pytest
from pyspark.sql import functions as F

from gridtally.common.components import find_connected_components
from gridtally.operators.accounts import (
    build_daily_sketches,
    estimate_reporting_accounts,
    sample_by_industry,
)
from gridtally.queries.accounts import (
    approx_reporting_accounts,
    sample_accounts_by_industry,
)
from gridtally.queries.readings_sql import HAS_ACCOUNT, VALID_READINGS
from gridtally.queries.usage import approx_kwh_quantiles
from gridtally.queries.usage_sql import SECTOR_READINGS
from tests.support import to_multiset, make_df, run_sql


def test_approx_account_counts_are_exact_at_low_cardinality(spark, tables):
    exact_sql = f"""
        SELECT grain, label, count(*) AS readings, count(DISTINCT account_id) AS accounts
        FROM (SELECT account_id, unnest(['day', 'month', 'all']) AS grain,
                     unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS label
              FROM ({VALID_READINGS}))
        GROUP BY ALL"""
    expected = to_multiset(
        row.values() for row in run_sql(exact_sql, tables).to_pylist()
    )
    assert to_multiset(approx_reporting_accounts(spark, tables)) == expected


def test_sketches_stay_small_and_merge_accurately_at_high_cardinality(spark):
    readings_df = spark.range(400_000).select(
        (F.col("id") % 300_000).cast("string").alias("account_id"),
        F.expr("timestampadd(DAY, id div 200000, timestamp_ntz'2024-01-01')").alias(
            "ts"
        ),
    )
    sketches_df = build_daily_sketches(readings_df)
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    for row in estimate_reporting_accounts(sketches_df).collect():
        assert row.accounts == pytest.approx(
            200_000 if row.grain == "day" else 300_000, rel=0.03
        )


def test_approx_quantiles_are_within_rank_error(spark, tables):
    exact_sql = f"""SELECT major_sector, hour(ts) AS hour, list(kwh ORDER BY kwh) AS ordered
                FROM ({SECTOR_READINGS}) GROUP BY ALL"""
    rows = run_sql(exact_sql, tables).to_pylist()
    groups = {(row["major_sector"], row["hour"]): row["ordered"] for row in rows}
    for sector, hour, count, *estimates in approx_kwh_quantiles(
        spark, tables
    ).collect():
        values = groups.pop((sector, hour))
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )
    assert not groups


def test_stratified_sample_takes_ten_percent_of_each_stratum(spark, tables):
    sql = f"SELECT account_id, min(naics) FROM customer_accounts WHERE {HAS_ACCOUNT} GROUP BY ALL"
    strata = dict(row.values() for row in run_sql(sql, tables).to_pylist())
    sizes = Counter(strata.values())
    sample = sample_accounts_by_industry(spark, tables).collect()
    assert Counter(row.naics for row in sample) == {
        key: ceil(n / 10) for key, n in sizes.items()
    }
    for account, naics, size, weight in sample:
        assert (naics, size, weight) == (
            strata[account],
            sizes[naics],
            size / ceil(size / 10),
        )


def test_sample_is_deterministic_for_a_given_seed(spark):
    customers_df = spark.range(20_000).selectExpr(
        "string(id) as account_id", "'111' as naics"
    )

    def sample_account_ids(df, seed: int) -> set[int]:
        return {
            int(row.account_id) for row in sample_by_industry(df, seed=seed).collect()
        }

    sample = sample_account_ids(customers_df, 1)
    assert len(sample) == 2000
    assert (
        sample_account_ids(customers_df.union(customers_df).repartition(3), 1) == sample
    )
    assert len(sample_account_ids(customers_df, 2) & sample) == pytest.approx(
        200, abs=50
    )
    assert sum(account < 10_000 for account in sample) == pytest.approx(1000, abs=80)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 1000)
    chain = nodes[:400]
    star = nodes[400:900]
    random_graph = nodes[900:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), (5000, 5000)]
    edges += [
        (node, rng.choice(random_graph[:i]))
        for i, node in enumerate(random_graph)
        if i
        for _ in "ab"
    ]
    components_df = find_connected_components(
        make_df(spark, "node int, other int", edges)
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(component))
        for component in (chain, star, random_graph)
        for node in sorted(component)[1:]
    )
