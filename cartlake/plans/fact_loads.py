"""Load strategies for ``fact_orders``, from the cheapest to the most complete.

The table is partitioned by order date. All rows of an order are always replaced together, since
``order_id`` is not unique at the table's grain.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, inline, lit, struct, unix_date
from pyspark.sql.types import DateType

from cartlake.functions.dates import date_literal
from cartlake.operators.cleaning import (
    LINEAGE_SCHEMA,
    try_cast_column,
    fill_nulls_by_type,
)
from cartlake.operators.joins import is_broadcastable, union_by_name
from cartlake.operators.keys import KeySet
from cartlake.operators.merge import merge_by_key, restate
from cartlake.plans import star
from cartlake.plans.silver import AMOUNT_COLUMNS, RULES
from cartlake.session import map_concurrently
from cartlake.sources.scratch import create_local_dataframe
from cartlake.sources.tables import DatedTable

# Default high-water mark for a table with no dated orders.
MIN_HIGH_WATER_MARK = dt.date(1900, 1, 1)


def fact_table(spark: SparkSession, gold: str) -> DatedTable:
    """Return the ``fact_orders`` table under ``gold``. The table need not exist yet."""
    return DatedTable(spark, f"{gold}/fact_orders", "order_date")


def high_water_mark(table: DatedTable) -> DataFrame:
    """Return a single row with the table's latest order date, or null. Only the last partition is read."""
    return table.read(table.partitions[-1:]).agg(
        F.max("order_date").alias("high_water_mark")
    )


def filter_after_high_water_mark(
    orders_df: DataFrame, table: DatedTable, lookback_days: int = 0
) -> DataFrame:
    """Return the orders dated strictly after the table's high-water mark minus ``lookback_days``.

    The high-water mark is applied as a literal, so the predicate is pushed down to the Parquet scan.
    """
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    max_order_date = high_water_mark(table).first()[0]
    cutoff = (
        lit(MIN_HIGH_WATER_MARK)
        if max_order_date is None
        else date_sub(date_literal(max_order_date), lookback_days)
    )
    return orders_df.filter(col("order_date") > cutoff)


def select_orders_to_load(
    table: DatedTable,
    orders_df: DataFrame,
    *,
    lookback_days: int = 0,
    full_refresh: bool = False,
) -> DataFrame:
    """Return the silver orders that :func:`load` would read."""
    return (
        orders_df
        if full_refresh or not table.exists
        else filter_after_high_water_mark(orders_df, table, lookback_days)
    )


def load(
    table: DatedTable,
    silver: star.Silver,
    *,
    lookback_days: int = 0,
    full_refresh: bool = False,
) -> int:
    """Build the table in full, or upsert the orders after its high-water mark. Return the number of rows loaded.

    An incremental load misses undated orders and late-arriving data for orders on or before the
    high-water mark. A lookback window picks up the recent ones, and :func:`apply_changes` all of them.
    """
    if full_refresh or not table.exists:
        return table.replace(_build_fact_rows(table, silver), arranged=True)
    orders_df = filter_after_high_water_mark(silver["orders"], table, lookback_days)
    order_keys = KeySet.of(orders_df, "order_id")
    filtered_silver = star.filter_to_orders({**silver, "orders": orders_df}, order_keys)
    # Exclude orders without items: they produce no fact rows to replace their existing ones.
    return _rebuild_orders(
        table,
        filtered_silver,
        (
            KeySet.of(filtered_silver["order_items"], "order_id")
            if order_keys.is_broadcast
            else None
        ),
    )


def backfill(
    table: DatedTable, silver: star.Silver, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Restate the orders dated ``start_date`` through ``end_date`` from ``silver`` and return the change feed.

    An order that has moved out of the range is deleted, and one that has moved into it is removed
    from its old partition.
    """
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    in_range = col("order_date").between(start_date, end_date)
    orders_df = silver["orders"].filter(in_range)
    order_keys = KeySet.of(orders_df, "order_id")
    filtered_silver = star.filter_to_orders({**silver, "orders": orders_df}, order_keys)
    orders_with_items_df = order_keys.keep(
        filtered_silver["order_items"].select("order_id")
    )
    affected_ids_df = union_by_name(
        [
            table.read(table.between(start_date, end_date))
            .filter(in_range)
            .select("order_id"),
            orders_with_items_df,
        ]
    )
    return _restate_orders(
        table, filtered_silver, KeySet.stored(affected_ids_df, "order_id")
    )


def apply_changes(
    table: DatedTable, silver: star.Silver, bronze_changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Update the table to match a full build from ``silver`` and return the change feed.

    ``bronze_changes`` maps table names to the bronze rows received since the fact table was last fully
    up to date. Only potentially affected orders are rebuilt, and only those that changed are written.
    """
    if not table.exists:
        raise FileNotFoundError(f"there is no table at {table.path}")
    affected_keys = find_affected_orders(table, bronze_changes)
    return _restate_orders(
        table, star.filter_to_orders(silver, affected_keys), affected_keys
    )


def rebuild_affected(
    table: DatedTable, silver: star.Silver, bronze_changes: Mapping[str, DataFrame]
) -> None:
    """Rewrite every affected order, skipping the row comparison that :func:`apply_changes` performs."""
    affected_keys = find_affected_orders(table, bronze_changes)
    _rebuild_orders(table, star.filter_to_orders(silver, affected_keys), affected_keys)


def find_affected_orders(
    table: DatedTable, bronze_changes: Mapping[str, DataFrame]
) -> KeySet:
    """Return the ``order_id`` of every order whose fact rows may be affected by ``bronze_changes``.

    This covers orders referenced directly by the changes, and existing orders that reference a changed
    item, payment, product, customer or date. The latter includes the previous order of a reassigned item.
    """
    order_id_dfs = [create_local_dataframe(table.spark, [], "order_id long")]
    order_id_dfs += [
        _select_fact_key(df, "order_id")
        for name, df in bronze_changes.items()
        if name in AMOUNT_COLUMNS
    ]
    changed_key_dfs = [
        _select_fact_key(df, RULES[name].key)
        for name, df in bronze_changes.items()
        if name != "orders"
    ]
    if table.partitions and changed_key_dfs:
        order_id_dfs.append(_find_orders_referencing(table.read(), changed_key_dfs))
    return KeySet.stored(
        union_by_name(df.select("order_id") for df in order_id_dfs), "order_id"
    )


def _find_orders_referencing(fact_df: DataFrame, key_dfs: list[DataFrame]) -> DataFrame:
    """Return the orders that reference a key in any of the single-column DataFrames ``key_dfs``.

    A small fact table is scanned once. A large one is searched per key column, so that one large
    key set does not force a shuffle for the others.
    """

    def find_order_ids(keys_df: DataFrame) -> DataFrame:
        return (
            KeySet.of(keys_df, *keys_df.columns)
            .find(fact_df.select("order_id", *keys_df.columns))
            .select("order_id")
        )

    if not is_broadcastable(fact_df):
        return union_by_name(
            map_concurrently(fact_df.sparkSession, find_order_ids, key_dfs)
        )

    def build_join_key(index: int) -> Column:
        (field,) = key_dfs[index].schema
        value = (
            unix_date(field.name) if field.dataType == DateType() else col(field.name)
        )
        return struct(lit(index).alias("place"), value.cast("long").alias("value"))

    indices = range(len(key_dfs))
    lookup_keys = KeySet.of(
        union_by_name(
            key_dfs[index].select(inline(array(build_join_key(index))))
            for index in indices
        ),
        "place",
        "value",
    )
    return lookup_keys.keep(
        fact_df.select("order_id", inline(array(*map(build_join_key, indices))))
    )


def _build_fact_rows(table: DatedTable, silver: star.Silver) -> DataFrame:
    table.expect(silver["order_items"])
    return star.fact_orders(silver, table.partition_label())


def _rebuild_orders(
    table: DatedTable, silver: star.Silver, order_keys: KeySet | None
) -> int:
    """Rebuild fact rows from ``silver`` and upsert them by ``order_id``.

    Passing ``order_keys`` up front lets the merge write the new rows while it deletes the old ones.
    """
    return merge_by_key(
        table,
        _build_fact_rows(table, silver),
        "order_id",
        scope=order_keys,
        arranged=True,
    )


def _restate_orders(
    table: DatedTable, silver: star.Silver, order_keys: KeySet
) -> DataFrame:
    return restate(
        table,
        order_keys,
        _build_fact_rows(table, silver),
        ignoring=LINEAGE_SCHEMA.names,
        arranged=True,
    )


def _select_fact_key(bronze_df: DataFrame, key_column: str) -> DataFrame:
    """Select a bronze key column, normalized to match its name and values in the fact table."""
    if key_column == "date":
        return bronze_df.select(
            try_cast_column(bronze_df, key_column, DateType()).alias("order_date")
        )
    return fill_nulls_by_type(bronze_df.select(key_column))
