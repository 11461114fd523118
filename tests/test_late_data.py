"""Test that late, split and out-of-order drops produce the same tables as a single batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartlake.definitions import definition
from cartlake.plans import customers
from cartlake.shop import Shop
from cartlake.streaming import payments
from tests.helpers import assert_same_rows, column, day, raw, run_sql, values

# (orders, payments) predicates selecting the rows that are delayed until the second batch.
LATE_DATA_SCENARIOS = {
    "orders ahead": ("false", "drop_date > '2023-03-01'"),
    "payments ahead": ("true", "false"),
    "late drops": (
        "drop_date IN ('2023-03-01', '2023-06-30')",
        "drop_date IN ('2023-03-08', '2023-07-01')",
    ),
    "an order turns hot": ("false", "order_id = 1"),
}


def assert_matches_sql_definition(data_dir, df, name):
    assert_same_rows(df.toArrow(), run_sql(data_dir, definition(name)))


def land_and_read_streams(spark, landing_dir, tables):
    """Append ``tables`` as Parquet files and return a stream per table over all files written so far."""
    for name, df in tables.items():
        df.write.parquet(f"{landing_dir}/{name}", mode="append")
    return {
        name: spark.readStream.schema(df.schema).parquet(f"{landing_dir}/{name}")
        for name, df in tables.items()
    }


def split_into_batches(df):
    """Return an initial batch missing one old drop and half its last day, then that half, then the full history."""
    is_on_time = expr("drop_date <= '2023-07-01' AND drop_date <> '2023-03-31'")
    in_second_file = expr("drop_date = '2023-07-01'") & (F.hash(*df.columns) > 0)
    return df.filter(is_on_time & ~in_second_file), df.filter(in_second_file), df


def test_customer_history_merges_late_and_split_drops(spark, awkward_shop, tmp_path):
    table = customers.history_table(spark, str(tmp_path))
    customers_df = Shop(spark, awkward_shop).raw("customers")
    for batch_df in split_into_batches(customers_df):
        customers.merge_history(table, batch_df)
    assert_matches_sql_definition(awkward_shop, table.read(), "customer_history")
    customers.merge_history(table, customers_df)
    assert table.version == 3


def test_late_drop_can_remove_customer_version(spark, tmp_path):
    table = customers.history_table(spark, str(tmp_path))
    # The names are synthetic. Ties within a drop resolve to the name that sorts first.
    for name, drop_date in (
        ("Al", "2023-01-01"),
        ("Bo", "2023-02-01"),
        ("Al", "2023-02-01"),
    ):
        customers.merge_history(
            table, raw(spark, "customers", (1, name, None, None, drop_date))
        )
    assert values(table.read(), "full_name", "valid_from", "is_current") == [
        ("Al", day("2023-01-01"), True)
    ]
