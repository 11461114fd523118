"""Test connected components, pair counts and PageRank against brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.operators.baskets import Baskets
from cartlake.operators.components import connected_components
from tests.helpers import create_df, values


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(5).sample(range(600), 600)
    star = list(range(1000, 1300))
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    expected = [sorted(chain), star, [2000, 2001], [3000], [4000]]
    nodes_df = create_df(
        spark, "node long", *[(node,) for members in expected for node in members]
    )
    nodes_by_component = defaultdict(list)
    for node, component in values(
        connected_components(nodes_df, create_df(spark, "a long, b long", *edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == expected


@pytest.fixture(scope="module")
def baskets():
    """Generate baskets whose IDs overlap item IDs. Some items occur only in bulk or single-item baskets."""
    rng = random.Random(6)
    regular_baskets = [rng.sample(range(25), rng.randint(1, 5)) for _ in range(70)]
    bulk_baskets = [rng.sample(range(10, 45), size) for size in (6, 9, 20, 20, 30, 35)]
    return dict(enumerate([*regular_baskets, *bulk_baskets, [99]]))


def create_basket_items_df(spark, baskets):
    return create_df(
        spark,
        "basket long, item long",
        *[(basket, item) for basket, items in baskets.items() for item in items],
    )


def count_cooccurrences(baskets):
    return Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )


@pytest.mark.parametrize(("bulk_size", "at_least"), [(5, 1), (5, 3), (5, 5), (100, 3)])
def test_frequent_pairs(spark, baskets, bulk_size, at_least):
    expected = sorted(
        (a, b, n)
        for (a, b), n in count_cooccurrences(baskets).items()
        if a < b and n >= at_least
    )
    assert (
        values(
            Baskets(create_basket_items_df(spark, baskets), bulk_size).frequent_pairs(
                at_least
            )
        )
        == expected
    )


@pytest.mark.parametrize("bulk_size", [5, 100])
def test_page_rank(spark, baskets, bulk_size):
    weights = count_cooccurrences(baskets)
    weighted_degree = Counter()
    for (src, _), weight in weights.items():
        weighted_degree[src] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(6):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / weighted_degree[src]
        scores = {
            item: 0.15 / len(scores) + 0.85 * contributions[item] for item in scores
        }
    ranks = (
        Baskets(create_basket_items_df(spark, baskets), bulk_size)
        .page_rank(6, 0.85)
        .collect()
    )
    assert {row.item: row.neighbours for row in ranks} == Counter(
        src for src, _ in weights
    )
    assert {row.item: row.score for row in ranks} == pytest.approx(scores, rel=1e-12)


def test_full_catalogue_basket_is_not_expanded_into_pairs(spark):
    num_items = 200_000
    bulk_df = spark.range(num_items).select(
        lit(0).cast("long").alias("basket"), col("id").alias("item")
    )
    baskets = Baskets(
        bulk_df.union(
            create_basket_items_df(spark, {1: [1, 2, 3], 2: [1, 2, num_items]})
        )
    )
    assert values(baskets.frequent_pairs(3)) == [(1, 2, 3)]
    ranks_df = baskets.page_rank(1, 0.85)
    assert values(ranks_df.groupBy("neighbours").count()) == [
        (2, 1),
        (num_items - 1, num_items - 2),
        (num_items, 2),
    ]
    assert ranks_df.agg(F.sum("score")).first()[0] == pytest.approx(1)


def test_counts_neighbours_in_overlapping_bulk_baskets_without_enumerating_pairs(spark):
    bulk_dfs = [
        spark.range(start, start + 100_000).selectExpr(
            f"{start}L AS basket", "id AS item"
        )
        for start in (0, 60_000)
    ]
    basket_items_df = (
        bulk_dfs[0]
        .union(bulk_dfs[1])
        .union(create_basket_items_df(spark, {1: [1, 2, 159_999]}))
    )
    ranks_df = Baskets(basket_items_df).page_rank(1, 0.85)
    assert values(ranks_df.groupBy("neighbours").count()) == [
        (99_999, 119_997),
        (100_000, 2),
        (100_001, 1),
        (159_999, 40_000),
    ]
