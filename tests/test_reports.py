"""Test each report's edge cases against hand-calculated results. All customer data is synthetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake.functions.money import to_cents
from cartlake.reports import cash, customers, products, revenue
from cartlake.shop import FACTS, Shop
from tests.helpers import column, day, create_df, raw, values


def date_from_offset(offset):
    """Return the date ``offset`` days after 2023-01-01, or None if ``offset`` is None."""
    return None if offset is None else day("2023-01-01") + dt.timedelta(offset)


@pytest.fixture
def orders(spark):
    """Return a factory that builds orders from (day offset, customer ID, total), with IDs starting at 1."""
    schema = "order_id long, order_date date, customer_id long, total_amount double"
    return lambda *rows: create_df(
        spark,
        schema,
        *[
            (n, date_from_offset(offset), *rest)
            for n, (offset, *rest) in enumerate(rows, 1)
        ],
    )


@pytest.fixture
def items(spark):
    """Return a factory that builds items from (order ID, product ID, quantity, price), with IDs starting at 1."""
    schema = "order_item_id long, order_id long, product_id long, quantity int, price double, item_total double"
    return lambda *rows: create_df(
        spark, schema, *[(n, *row, row[2] * row[3]) for n, row in enumerate(rows, 1)]
    )


@pytest.fixture
def payments(spark):
    """Return a factory that builds payments from (order ID, day offset, amount), with IDs starting at 1."""
    schema = "payment_id long, order_id long, payment_date date, payment_amount double"
    return lambda *rows: create_df(
        spark,
        schema,
        *[
            (n, order_id, date_from_offset(offset), amount)
            for n, (order_id, offset, amount) in enumerate(rows, 1)
        ],
    )


@pytest.fixture
def catalogue(spark):
    rows = [
        (product, f"p{product}", "toys" if product < 20 else "garden")
        for product in (*range(1, 13), 20)
    ]
    return create_df(
        spark, "product_id long, product_name string, category string", *rows
    )


@pytest.fixture
def members(spark):
    return create_df(
        spark,
        "customer_id long, full_name string, join_date date",
        *[(n, "A B", date_from_offset(0)) for n in range(1, 6)],
    )


def values_by_key(df, key_col, value_col):
    return [value for _, value in values(df, key_col, value_col)]


def test_settlement_status_is_exact_to_the_cent(orders, items, payments):
    payments_df = payments(
        (1, 0, 10.0), (2, 0, 10.01), (3, 0, 9.99), (4, 0, 5.0), (4, 1, -5.0)
    )
    balances = cash.compute_order_balances(
        orders(*[(0, 1, 10.0)] * 5), items(), payments_df
    )
    assert values_by_key(balances, "order_id", "status") == [
        "settled",
        "overpaid",
        "part_paid",
        "unpaid",
        "unpaid",
    ]


def test_allocation_preserves_total_even_without_positive_lines(
    orders, items, payments
):
    items_df = items(
        *[(1, 1, 1, 1.0)] * 3, (1, 1, -1, 1.0), (2, 1, 0, 1.0), (2, 1, -2, 1.0)
    )
    payments_df = payments((1, 0, 1.0), (2, 0, 0.05))
    expected = [Decimal(n) / 100 for n in (33, 34, 33, 0, 3, 2)]
    assert (
        values_by_key(
            cash.allocate_payments(items_df, payments_df),
            "order_item_id",
            "allocated_amount",
        )
        == expected[:3]
    )
    facts = cash.order_line_facts(
        orders((0, 1, 1.0), (0, 1, 1.0)), items_df, payments_df
    )
    assert values_by_key(facts, "order_item_id", "allocated_amount") == expected


def test_line_allocations_sum_to_order_payments(cramped, awkward_shop):
    silver = Shop(cramped, awkward_shop).stored_silver(*FACTS)
    allocated_cents = (
        cash.order_line_facts(*silver.values())
        .groupBy("order_id")
        .agg(F.sum("allocated_amount") * 100)
    )
    paid_cents = dict(
        values(
            silver["payments"]
            .groupBy("order_id")
            .agg(F.sum(to_cents("payment_amount")))
        )
    )
    assert all(
        amount == paid_cents.get(order_id, 0)
        for order_id, amount in values(allocated_cents)
    )


def test_detects_double_charges_within_three_days(payments):
    payments_df = payments(
        (1, 0, 5.0), (1, 3, 5.0), (1, 7, 5.0), (1, 7, 5.01), (2, 0, -5.0), (2, 0, -5.0)
    )
    assert values(
        cash.find_double_charges(payments_df),
        "payment_id",
        "previous_payment_id",
        "gap_days",
    ) == [(2, 1, 3)]


def test_aging_buckets_end_on_days_30_60_and_90(orders, payments):
    april_30 = 119
    orders_df = orders(
        *[
            (april_30 - age, 1, 2.0**n)
            for n, age in enumerate((0, 30, 31, 60, 61, 90, 91))
        ]
    )
    aging = cash.receivables_aging(
        orders_df, payments((7, april_30, 4.0), (7, april_30 + 1, 60.0))
    )
    open_in_april = values(
        aging.filter(aging.month_end == date_from_offset(april_30)),
        "age_bucket",
        "open_amount",
    )
    assert open_in_april == [("0-30", 3), ("31-60", 12), ("61-90", 48), ("91+", 60)]


def test_days_to_full_payment_right_censors_open_orders(orders, payments):
    orders_df = orders((0, 1, 5.0), (0, 1, 5.0), (0, 1, 5.0), (7, 1, 5.0))
    curve = cash.days_to_full_payment(
        orders_df,
        payments((1, 1, 5.0), (2, 1, 4.99), (2, 5, 0.01)),
        date_from_offset(10),
    )
    assert values(curve, "days", "paid_share") == [
        (1, 0.25),
        (3, 0.25),
        (5, 0.625),
        (10, 0.625),
    ]


def test_lifetime_value_counts_undated_orders_and_breaks_ties_by_name(
    members, orders, items, payments, catalogue
):
    orders_df = orders((0, 1, 1.0), (9, 1, 2.0), (11, 1, 4.0), (None, 1, 8.0))
    items_df = items((1, 1, 1, 3.0), (2, 20, 1, 3.0))
    result = customers.lifetime_value(
        members, orders_df, items_df, payments((4, 0, 8.0)), catalogue
    )
    columns = (
        "customer_id",
        "order_count",
        "order_amount",
        "paid_amount",
        "longest_gap_days",
        "top_category",
    )
    assert values(result, *columns)[:2] == [
        (1, 4, 15, 8, 9, "garden"),
        (2, 0, 0, 0, None, None),
    ]


def test_tied_customers_share_the_lower_rfm_score(orders):
    scores = customers.rfm_scores(
        orders(
            *[(n, n, spend) for n, spend in enumerate((1.0, 2.0, 2.0, 2.0, 9.0), 1)]
        ),
        date_from_offset(5),
    )
    expected = [(1, 1, 1, 1), (2, 2, 1, 2), (3, 3, 1, 2), (4, 4, 1, 2), (5, 5, 1, 5)]
    assert values(scores, "customer_id", "r_score", "f_score", "m_score") == expected


def test_cohorts_are_monthly_and_include_inactive_months(orders):
    result = customers.cohort_retention(
        orders((0, 1, 1.0), (30, 2, 1.0), (31, 3, 1.0), (59, 1, 1.0), (40, 0, 1.0))
    )
    expected = [
        (date_from_offset(0), 0, 1.0),
        (date_from_offset(0), 1, 0.0),
        (date_from_offset(0), 2, 0.5),
        (date_from_offset(31), 0, 1.0),
        (date_from_offset(31), 1, 0.0),
    ]
    assert values(result, "cohort_month", "months_since", "retention") == expected


def test_rolling_active_counts_distinct_customers_over_seven_days(orders):
    active = customers.rolling_active(
        orders((0, 1, 1.0), (0, 2, 1.0), (1, 2, 1.0), (9, 3, 1.0))
    )
    assert values_by_key(active, "activity_date", "active_7d") == [2] * 7 + [1, 0, 1]


def test_signup_conversion_window_ends_on_day_90(members, orders, payments):
    orders_df = orders(
        (90, 1, 1.0), (91, 2, 1.0), (-1, 3, 1.0), (0, 4, 1.0), (0, 5, 1.0), (1, 5, 1.0)
    )
    funnel = customers.signup_conversion(
        members, orders_df, payments((1, 90, 1.0), (4, 91, 1.0), (5, 0, 1.0))
    )
    assert values(funnel) == [(date_from_offset(0), 5, 3, 2, 1, 30.0)]


def test_identity_clusters_link_transitively_through_emails_with_at_sign(spark):
    customer_emails = [
        (1, "a@x.test"),
        (2, " A@x.test"),
        (2, "b@x.test"),
        (3, "b@x.test"),
        (4, "none"),
        (5, "none"),
    ]
    clusters = customers.identity_clusters(
        create_df(spark, "customer_id long, email string", *customer_emails)
    )
    assert values_by_key(clusters, "customer_id", "cluster_id") == [1, 1, 1, 4, 5]


def test_daily_trend_uses_7_28_and_364_day_lookbacks(orders, items):
    trend = revenue.daily_trend(
        orders((0, 1, 0.0), (365, 1, 0.0)), items((1, 1, 1, 5.0), (2, 1, 1, 2.0))
    )
    rows = values(
        trend,
        "order_date",
        "revenue_7d",
        "revenue_28d",
        "revenue_ytd",
        "revenue_prior_year",
    )
    expected = [
        (5, 5, 5, None),
        (0, 5, 5, None),
        (0, 5, 5, None),
        (0, 0, 5, None),
        (0, 0, 5, 5),
        (2, 2, 2, 0),
    ]
    assert [rows[offset][1:] for offset in (6, 7, 27, 28, 364, 365)] == expected


def test_monthly_kpis_distinguish_guests_new_customers_and_refunds(orders, payments):
    orders_df = orders((30, 1, 4.0), (31, 1, 1.0), (31, 2, 2.0), (31, 0, 3.0))
    result = revenue.monthly_kpis(orders_df, payments((9, 31, 7.0), (9, 31, -2.0)))
    assert values(result) == [
        (date_from_offset(0), 1, 4, 4.0, 0, 1, 1, None, 0, 0),
        (date_from_offset(31), 3, 6, 2.0, 1, 2, 1, 1.5, 7, 2),
    ]


def test_cube_counts_multi_category_order_once_in_total(
    spark, orders, items, catalogue
):
    dates = create_df(
        spark,
        "date date, day_of_week string, month string, year int",
        (date_from_offset(0), "sunday", "january", 2023),
    )
    cube = revenue.cube(
        orders((0, 1, 0.0)),
        items((1, 1, 1, 1.0), (1, 2, 1, 2.0), (1, 20, 1, 4.0)),
        catalogue,
        dates,
    )
    expected = [("ALL", 3, 1, 7), ("garden", 1, 1, 4), ("toys", 2, 1, 3)]
    assert values(
        cube, "product_category", "line_count", "order_count", "revenue"
    ) == sorted(expected * 8)


def test_price_volume_bridge_decomposes_revenue_change(orders, items, catalogue):
    items_df = items((1, 1, 2, 5.0), (2, 1, 3, 6.0), (1, 2, 1, 4.0), (2, 3, 1, 7.0))
    result = revenue.price_volume_bridge(
        orders((-1, 1, 0.0), (0, 1, 0.0)), items_df, catalogue, 2023
    )
    assert values(result) == [("toys", 14, 5, 3, 7, -4, 25)]


def test_revenue_is_attributed_to_current_customer_location(spark, orders):
    address_history = [
        (1, location, location, dt.datetime(2023, month, 1))
        for month, location in ((1, "Old"), (2, "NEW "))
    ]
    profiles = create_df(
        spark,
        "customer_id long, state string, city string, ingestion_timestamp timestamp",
        *address_history,
    )
    result = revenue.by_state_and_city(
        orders((0, 1, 1.0), (0, 0, 2.0), (0, 2, 4.0)), profiles
    )
    assert values(result) == [
        (2023, "na", "na", 2, 1, 6),
        (2023, "new", "new", 1, 1, 1),
    ]


def test_order_value_percentiles_use_nearest_rank(orders):
    result = revenue.order_value_percentiles(
        orders(*[(0, 1, float(total)) for total in range(1, 11)])
    )
    assert values(result, "p25", "p50", "p75", "p90", "p99") == [(3, 5, 8, 9, 10)]


def test_top_products_report_prior_rank_outside_top_n(orders, items, catalogue):
    items_df = items(
        *[(1, product, 1, 1.0) for product in range(1, 13)], (2, 12, 1, 1.0)
    )
    top_products = products.top_by_category(
        orders((89, 1, 0.0), (90, 1, 0.0)), items_df, catalogue
    )
    expected = [(product, product, None) for product in range(1, 11)] + [(12, 1, 12)]
    assert values(top_products, "product_id", "revenue_rank", "prior_rank") == expected


@pytest.mark.parametrize(
    ("sales", "classes"), [((80, 15, 5), "ABC"), ((79.99, 15, 5.01), "AAB")]
)
def test_abc_classes_change_at_exactly_80_and_95_percent(items, sales, classes):
    result = products.abc_classes(
        items(
            *[(1, product, 1, float(amount)) for product, amount in enumerate(sales, 1)]
        )
    )
    assert "".join(values_by_key(result, "product_id", "abc_class")) == classes


def create_product_prices_df(spark, *prices):
    return raw(
        spark,
        "products",
        *[
            (1, "p", "toys", price, str(date_from_offset(offset)))
            for offset, price in prices
        ],
    )


def test_list_price_applies_from_effective_date(spark, orders, items):
    orders_df = orders(*[(offset, 1, 0.0) for offset in (-1, 0, 4, 5)])
    items_df = items(*[(n, 1, 1, 1.0) for n in range(1, 5)])
    result = products.list_price_as_of(
        orders_df, items_df, create_product_prices_df(spark, (0, 2.0), (5, 3.0))
    )
    assert values_by_key(result, "order_item_id", "list_price") == [None, 2.0, 2.0, 3.0]


def test_price_change_windows_are_truncated_at_data_boundaries(spark, orders, items):
    orders_df = orders(*[(offset, 1, 0.0) for offset in range(100)])
    items_df = items(*[(n, 1, 2, 1.0) for n in range(1, 101)])
    prices = create_product_prices_df(
        spark, (0, 1.0), (5, 2.0), (20, 2.0), (50, 3.0), (97, 4.0), (200, 5.0)
    )
    result = products.price_change_effects(orders_df, items_df, prices)
    expected = [
        (2.0, 10, 5, 56, 28),
        (3.0, 56, 28, 56, 28),
        (4.0, 56, 28, 6, 3),
        (5.0, 0, 0, 0, 0),
    ]
    assert (
        values(
            result,
            "new_price",
            "units_before",
            "days_before",
            "units_after",
            "days_after",
        )
        == expected
    )


def create_basket_items_df(items, *baskets):
    return items(
        *[
            (order_id, product, 1, 1.0)
            for order_id, basket in enumerate(baskets, 1)
            for product in basket
        ]
    )


def test_pair_affinity_requires_min_support_of_three_orders(items):
    pairs = products.pair_affinity(
        create_basket_items_df(items, [1, 2, 2], [1, 2, 3], [1, 2, 3], [1], [4], [4])
    )
    columns = (
        "product_a",
        "product_b",
        "pair_orders",
        "confidence_ab",
        "confidence_ba",
        "lift",
    )
    assert values(pairs, *columns) == [(1, 2, 3, 0.75, 1.0, 1.5)]


def test_frequent_itemsets_require_min_support_of_five_orders(items):
    assert column(
        products.frequent_itemsets(
            create_basket_items_df(items, [1, 2], *[[1, 2, 3]] * 4)
        ),
        "product_ids",
    ) == ["1", "1,2", "2"]


def test_copurchase_rank_single_iteration_on_path_graph(items):
    ranks = products.copurchase_rank(
        create_basket_items_df(items, [1, 2], [2, 3], [4]), iterations=1
    )
    assert values_by_key(ranks, "product_id", "score") == pytest.approx(
        [0.05 + 0.85 * share / 6 for share in (1, 4, 1)]
    )
