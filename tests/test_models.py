"""Test approximations against exact results and trained models against held-out outcomes."""

from __future__ import annotations

import math
import random
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cartlake.catalog import QUERIES
from cartlake.definitions import definition
from cartlake.models import (
    anomalies,
    buyers,
    demand,
    queries,
    recommendations,
    sampling,
)
from cartlake.reports.cash import compute_order_balances
from cartlake.session import map_concurrently
from cartlake.shop import FACTS, Shop
from tests.expectations import APPROXIMATE_OUTPUTS
from tests.helpers import column, day, run_sql, build_silver_tables, values

DROP_DATE = "2024-01-01"


@pytest.fixture(scope="module")
def large_shop(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["large", "awkward"])
def case(request, spark, cramped, large_shop, awkward_shop):
    return (spark, large_shop) if request.param == "large" else (cramped, awkward_shop)


def sql(data_dir, statement):
    """Run SQL with each ``{name}`` replaced by its definition and return a pandas DataFrame."""
    names = (
        "sold_lines",
        "silver_order_items",
        "silver_products",
        "buyer_orders",
        "customer_rfm_scores",
    )
    return run_sql(
        data_dir, statement.format(**{name: f"({definition(name)})" for name in names})
    ).to_pandas()


def result(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def assert_same_pandas_rows(actual, expected):
    columns = list(expected.columns)
    assert sorted(actual[columns].itertuples(index=False)) == sorted(
        expected.itertuples(index=False)
    )


def test_empty_shop_returns_empty_results(spark, empty_shop):
    assert not any(
        map_concurrently(
            spark,
            lambda name: QUERIES[name](spark, empty_shop).collect(),
            APPROXIMATE_OUTPUTS,
        )
    )


def test_reports_all_hot_keys_and_no_infrequent_keys(case):
    hot_keys = result(queries.approx_hot_keys, *case)
    for table, columns in queries.JOIN_KEYS.items():
        for name in columns:
            keys = pc.fill_null(
                pq.read_table(Path(case[1]) / f"raw_{table}.parquet")[name], 0
            ).to_pandas()
            exact_counts = keys.value_counts()
            reported = hot_keys[
                (hot_keys.table_name == table) & (hot_keys.column_name == name)
            ]
            assert set(exact_counts.index[exact_counts >= 0.01 * len(keys)]) <= set(
                reported.key_value
            )
            for row in reported.itertuples():
                assert row.table_rows == len(keys) and exact_counts[
                    row.key_value
                ] >= 0.005 * len(keys)
                assert abs(
                    row.estimated_rows - exact_counts[row.key_value]
                ) <= math.ceil(0.002 * len(keys))


def test_sample_is_determined_by_rate_and_seed(spark, awkward_shop):
    facts = Shop(spark, awkward_shop).raw_tables(*FACTS)

    def sample_ids(rate, seed):
        return set(
            column(sampling.sample_orders(facts, rate, seed)["orders"], "order_id")
        )

    assert (
        set()
        == sample_ids(0, 1)
        < sample_ids(0.2, 1)
        < sample_ids(0.6, 1)
        < sample_ids(1, 1)
    )
    assert sample_ids(1, 1) == set(column(facts["orders"], "order_id")) - {None}
    assert sample_ids(0.2, 1) != sample_ids(0.2, 2)


def test_identical_buyers_share_one_segment(spark):
    orders_df = build_silver_tables(
        spark, orders=[(n, "2023-01-01", n, -1.0, DROP_DATE) for n in (1, 2, 3)]
    )["orders"]
    assert column(buyers.segment_buyers(orders_df, day("2023-12-31")), "segment") == [
        1,
        1,
        1,
    ]


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_recommends_remaining_products_to_buyer_of_most_of_catalogue(spark):
    purchases = {1: range(1, 29), 2: [29], 3: [30]}
    silver = build_silver_tables(
        spark,
        orders=[(buyer, "2023-01-01", buyer, 1.0, DROP_DATE) for buyer in purchases],
        order_items=[
            (product, buyer, product, 1, 1.0, DROP_DATE)
            for buyer, products in purchases.items()
            for product in products
        ],
    )
    recommendations_df = recommendations.recommend(
        silver["orders"],
        silver["order_items"],
        day("2023-12-31"),
        picks=3,
        best_sellers=2,
    )
    expected_popular = [(buyer, product) for buyer in (2, 3) for product in (3, 4, 5)]
    assert values(recommendations_df, "customer_id", "product_id") == [
        (1, 29),
        (1, 30),
        *expected_popular,
    ]


def test_recommendations_match_preferences_with_reseller_and_small_blocks(
    cramped, monkeypatch
):
    monkeypatch.setattr(recommendations, "BLOCK_LENGTH", 7)
    rng = random.Random(8)
    purchases = {
        buyer: rng.sample(range(1 + 10 * (buyer % 5), 11 + 10 * (buyer % 5)), 6)
        for buyer in range(2, 300)
    }
    purchases[1] = [product for product in range(1, 20_000) if product != 17]
    purchase_pairs = [
        (buyer, product)
        for buyer, products in purchases.items()
        for product in products
    ]
    silver = build_silver_tables(
        cramped,
        orders=[(buyer, "2023-01-01", buyer, 1.0, DROP_DATE) for buyer in purchases],
        order_items=[
            (item_id, *pair, 1, 1.0, DROP_DATE)
            for item_id, pair in enumerate(purchase_pairs)
        ],
    )
    recommendations_df = recommendations.recommend(
        silver["orders"], silver["order_items"], day("2023-12-31"), 2, 0, segments=16
    )
    reseller_row, *other_rows = values(recommendations_df, "customer_id", "product_id")
    assert (
        reseller_row == (1, 17)
        and len(other_rows) == 2 * 298
        and not set(other_rows) & set(purchase_pairs)
    )
    assert (
        np.mean([(product - 1) // 10 == buyer % 5 for buyer, product in other_rows])
        > 0.9
    )


def test_data_after_cutoff_does_not_leak_into_models(spark, data_dir):
    cutoff = day("2023-09-30")
    shop = Shop(spark, str(data_dir / "sf0.001"))
    orders_df, items_df, products_df = shop.stored_silver(
        "orders", "order_items", "products"
    ).values()

    def fit_and_predict(orders_df):
        return (
            values(recommendations.recommend(orders_df, items_df, cutoff)),
            values(
                demand.forecast_units(orders_df, items_df, products_df, cutoff).drop(
                    "actual_units"
                )
            ),
            dict(
                values(
                    buyers.repeat_purchase_scores(orders_df, cutoff),
                    "customer_id",
                    "probability",
                )
            ),
        )

    full_results, cutoff_results = map_concurrently(
        spark,
        fit_and_predict,
        [orders_df, orders_df.where(orders_df.order_date <= cutoff)],
    )
    assert all(full_results) and full_results[:2] == cutoff_results[:2]
    assert full_results[2] == pytest.approx(cutoff_results[2], abs=1e-6)


def test_injected_anomalies_score_highest_on_expected_feature(spark):
    order_ids = range(1, 301)
    totals = dict.fromkeys(order_ids, 20.0) | {1: 9000.0, 3: -20.0}
    silver = build_silver_tables(
        spark,
        orders=[
            (order_id, "2023-01-01", 1, total, DROP_DATE)
            for order_id, total in totals.items()
        ],
        order_items=[
            (order_id, order_id, 1, 2, 10.0, DROP_DATE) for order_id in order_ids
        ],
        payments=[
            (order_id, order_id, None, total, DROP_DATE)
            for order_id, total in totals.items()
        ]
        + [(1000 + n, 2, None, 0.0, DROP_DATE) for n in range(30)],
    )
    scores_df = anomalies.score_orders(
        compute_order_balances(*[silver[name] for name in FACTS]), rare_one_in=100
    )
    flagged = values(scores_df.where("is_anomaly"), "order_id", "oddest_trait")
    assert flagged == [(1, "total_vs_items"), (2, "payment_count")]
    assert column(scores_df.where("NOT passes_rules"), "order_id") == [3]
    assert column(
        scores_df.orderBy(scores_df.anomaly_score.desc()).limit(3), "order_id"
    ) == [1, 2, 3]
