from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count

from cartlake.plans import fact_loads, star
from cartlake.shop import Shop
from tests.helpers import (
    column,
    day,
    executed_plan,
    failing_publish,
    build_silver_tables,
    values,
)

DROP_DATE = "2024-01-01"


def build_silver_with_orders(spark, order_dates):
    """Build silver tables with one item for each order in ``order_dates``."""
    return build_silver_tables(
        spark,
        orders=[
            (order_id, order_date, 1, 1.0, DROP_DATE)
            for order_id, order_date in order_dates.items()
        ],
        order_items=[
            (order_id, order_id, 1, 1, 1.0, DROP_DATE) for order_id in order_dates
        ],
    )


@pytest.fixture
def table(spark, tmp_path):
    return fact_loads.fact_table(spark, str(tmp_path))


def test_fact_grain_is_one_row_per_item_and_payment(spark):
    silver = build_silver_tables(
        spark,
        orders=[
            (order_id, "2022-02-17", None, 1.0, DROP_DATE) for order_id in (1, 2, 3)
        ],
        order_items=[
            (item_id, order_id, 9, 1, 1.0, DROP_DATE)
            for item_id, order_id in enumerate([1, 1, 2, 2, 4])
        ],
        payments=[
            (payment_id, order_id, None, 1.0, DROP_DATE)
            for payment_id, order_id in enumerate([1, 1, 1, 3])
        ],
    )
    facts_df = star.fact_orders(silver)
    assert values(
        facts_df.groupBy("order_id").agg(count("*"), count("payment_id"))
    ) == [(1, 6, 6), (2, 2, 0)]
    assert set(
        values(facts_df, "customer_id", "product_id", "product_name", "order_year")
    ) == {(0, 9, None, None)}


def test_small_dimension_string_columns_are_not_shuffled(spark, awkward_shop):
    plan = executed_plan(
        star.fact_orders(Shop(spark, awkward_shop).stored_silver(), col("order_date"))
    ).splitlines()
    (exchange_index,) = [
        i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line
    ]
    shuffle_input = plan[exchange_index + 1]
    assert (
        "order_item_id" in shuffle_input
        and "product_name" not in shuffle_input
        and "customer_email" not in shuffle_input
    )


def test_incremental_load_selects_orders_strictly_after_high_water_mark(spark, table):
    initial_dates = {1: "2022-06-30", 2: None, 3: "2022-01-01"}
    assert fact_loads.load(table, build_silver_with_orders(spark, initial_dates)) == 3
    updated_silver = build_silver_with_orders(
        spark,
        initial_dates
        | {3: "2022-07-02", 4: "2022-06-29", 5: "2022-06-30", 6: "2022-07-01", 7: None},
    )
    with failing_publish("fact_orders"), pytest.raises(OSError):
        fact_loads.load(table, updated_silver)
    assert fact_loads.load(table, updated_silver) == 2
    assert (column(table.read(), "order_id"), table.partitions) == (
        [1, 2, 3, 6],
        ["none", "2022-06", "2022-07"],
    )

    version = table.version
    assert (fact_loads.load(table, updated_silver), table.version) == (0, version)
    fact_loads.load(table, updated_silver, lookback_days=3)
    assert column(table.read(), "order_id") == [1, 2, 3, 5, 6]
    assert fact_loads.load(table, updated_silver, full_refresh=True) == 7


def test_order_resent_without_items_keeps_existing_rows(spark, table):
    fact_loads.load(table, build_silver_with_orders(spark, {1: "2022-06-30"}))
    assert (
        fact_loads.load(
            table,
            build_silver_tables(spark, orders=[(1, "2022-07-05", 1, 1.0, DROP_DATE)]),
        )
        == 0
    )
    assert column(table.read(), "order_date") == [day("2022-06-30")]


def test_table_without_dates_uses_default_high_water_mark(spark, table):
    fact_loads.load(table, build_silver_with_orders(spark, {}))
    fact_loads.load(
        table,
        build_silver_with_orders(spark, {1: "1900-01-01", 2: "1900-01-02", 3: None}),
        lookback_days=30,
    )
    assert column(table.read(), "order_id") == [2]


def test_extreme_dates_are_stored_and_set_high_water_mark(spark, table):
    fact_loads.load(table, build_silver_with_orders(spark, {1: "0001-01-01"}))
    fact_loads.load(
        table,
        build_silver_with_orders(
            spark, {2: "0001-01-01", 3: "1582-10-10", 4: "9999-12-31"}
        ),
    )
    assert column(table.read(), "order_date") == [
        day("0001-01-01"),
        day("1582-10-10"),
        day("9999-12-31"),
    ]


def test_high_water_mark_filter_is_pushed_down_to_parquet_scan(
    spark, table, awkward_shop
):
    fact_loads.load(table, build_silver_with_orders(spark, {1: "2023-06-30"}))
    orders_df = fact_loads.filter_after_high_water_mark(
        Shop(spark, awkward_shop).stored_silver("orders")["orders"], table
    )
    assert (
        "PushedFilters: [IsNotNull(order_date), GreaterThan(order_date,2023-06-30)]"
        in executed_plan(orders_df)
    )


def test_backfill_rewrites_only_changed_month_partitions(spark, table):
    initial_dates = {
        1: "2023-01-05",
        2: "2023-02-05",
        3: "2023-04-05",
        4: "2023-05-05",
        5: None,
    }
    fact_loads.load(table, build_silver_with_orders(spark, initial_dates))
    unchanged_dirs = table.folders(["none", "2023-01", "2023-05"])
    updated_silver = build_silver_with_orders(
        spark, initial_dates | {1: "2023-01-06", 2: "2023-06-30", 3: "2023-07-01"}
    )
    changes_df = fact_loads.backfill(
        table, updated_silver, day("2023-04-01"), day("2023-06-30")
    )
    assert values(changes_df, "order_id", "change_type") == [
        (2, "update"),
        (3, "delete"),
    ]
    expected = [
        (1, day("2023-01-05")),
        (2, day("2023-06-30")),
        (4, day("2023-05-05")),
        (5, None),
    ]
    assert values(table.read(), "order_id", "order_date") == expected
    assert table.folders(["none", "2023-01", "2023-05"]) == unchanged_dirs

    version = table.version
    assert fact_loads.backfill(
        table, updated_silver, day("2023-04-01"), day("2023-06-30")
    ).isEmpty()
    assert table.version == version


def test_apply_changes_matches_full_rebuild_and_preserves_unaffected_orders(
    spark, table, data_dir
):
    shop = Shop(spark, str(data_dir / "sf0.001"))
    cutoff = day("2023-10-31")
    fact_loads.load(table, shop.stored_silver(until=cutoff))
    before_df = table.read()
    silver = shop.stored_silver()
    new_raw_tables = shop.raw_tables(after=cutoff)
    changes_df = fact_loads.apply_changes(table, silver, new_raw_tables)
    rebuilt_df = star.fact_orders(silver)
    assert values(table.read().drop("ingestion_timestamp")) == values(
        rebuilt_df.drop("ingestion_timestamp")
    )
    unaffected_rows = values(before_df.join(changes_df, "order_id", "left_anti"))
    assert (
        unaffected_rows
        and values(table.read().join(changes_df, "order_id", "left_anti"))
        == unaffected_rows
    )

    version = table.version
    assert fact_loads.apply_changes(table, silver, new_raw_tables).isEmpty()
    assert table.version == version
