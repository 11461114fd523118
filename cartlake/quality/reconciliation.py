"""Reconciliation checks for rows and amounts that are lost or duplicated between layers."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cartlake.functions.dates import month_start
from cartlake.functions.money import to_cents, line_total, sum_money
from cartlake.operators.cleaning import LINEAGE_SCHEMA, UNKNOWN_ID
from cartlake.operators.joins import union_by_name
from cartlake.operators.merge import compute_change_feed
from cartlake.plans.silver import AMOUNT_COLUMNS


class ForeignKey(NamedTuple):
    """A reference from a child table's ``column`` to its parent table's ``key``."""

    child: str
    column: str
    parent: str
    key: str


# The foreign keys joined to build fact_orders.
FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("payments", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("orders", "order_date", "dates", "date"),
)


def check_referential_integrity(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing references, orphan rows and unreferenced parents for each foreign key.

    A child row whose foreign key is 0 or a null date counts as ``missing``. Any other unmatched child
    row is an ``orphan``.
    """
    return union_by_name(
        _check_foreign_key(silver[fk.child], silver[fk.parent], fk)
        for fk in FOREIGN_KEYS
    )


def measure_parent_delays(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Measure the delay from an id's first reference to its parent row's arrival, per non-date foreign key.

    Joins find no match until the parent arrives, so this shows how long a load has to keep retrying.
    """
    return union_by_name(
        _measure_foreign_key_delay(raw[fk.child], raw[fk.parent], fk)
        for fk in FOREIGN_KEYS
        if fk.parent != "dates"
    )


def detect_fact_drift(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the months in which the stored ``fact_orders`` differs from a full rebuild and needs a backfill.

    An order that moved to another month is ``surplus`` in the old month and ``missing`` in the new one.
    """
    snapshots = [
        df.withColumn("month_start", month_start("order_date"))
        for df in (stored_df, rebuilt_df)
    ]
    change_types = {
        "missing_orders": "insert",
        "stale_orders": "update",
        "surplus_orders": "delete",
    }
    return (
        compute_change_feed(
            *snapshots, "month_start", "order_id", ignoring=LINEAGE_SCHEMA.names
        )
        .groupBy("month_start")
        .agg(
            *[
                count_if(col("change_type") == change_type).alias(name)
                for name, change_type in change_types.items()
            ],
            F.sum(col("rows_after") - col("rows_before")).alias("rows_short"),
        )
    )


def reconcile_layers(
    raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each fact table's row count and total amount across bronze, silver and ``fact_orders``.

    ``gold_repeated_amount`` is the sum of the ``fact_orders`` column, inflated by join fan-out. The
    fan-out is derived from each order's item and payment counts, so the table is never built.
    """
    amounts = union_by_name(
        silver[name].select("order_id", to_cents(column).alias(name))
        for name, column in AMOUNT_COLUMNS.items()
    )
    per_order = amounts.groupBy("order_id").agg(
        *[F.count(name).alias(f"{name}_rows") for name in AMOUNT_COLUMNS],
        *[F.sum(name).alias(name) for name in AMOUNT_COLUMNS],
    )
    item_count = col("order_items_rows")
    payment_fan_out = greatest("payments_rows", lit(1))
    fan_out = {
        "orders": item_count * payment_fan_out,
        "order_items": payment_fan_out,
        "payments": item_count,
    }
    in_gold = (col("orders_rows") > 0) & (item_count > 0)

    def build_metrics(table_name: str) -> Column:
        row_count = col(f"{table_name}_rows")
        amount = col(table_name)
        return struct(
            lit(table_name).alias("table_name"),
            _total(row_count).alias("silver_rows"),
            sum_money(amount).alias("silver_amount"),
            _total(when(in_gold, row_count)).alias("gold_ids"),
            sum_money(when(in_gold, amount)).alias("gold_amount"),
            sum_money(when(in_gold, amount * fan_out[table_name])).alias(
                "gold_repeated_amount"
            ),
        )

    silver_gold_totals = per_order.agg(
        array(*map(build_metrics, AMOUNT_COLUMNS)).alias("tables")
    ).select(inline("tables"))
    return union_by_name(
        _compute_bronze_totals(raw[name], name) for name in AMOUNT_COLUMNS
    ).join(silver_gold_totals, "table_name")


def _total(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))


def _compute_bronze_totals(df: DataFrame, table_name: str) -> DataFrame:
    amount = (
        line_total(col("quantity"), col("price"))
        if table_name == "order_items"
        else col(AMOUNT_COLUMNS[table_name])
    )
    return df.agg(
        lit(table_name).alias("table_name"),
        F.count("*").alias("bronze_rows"),
        sum_money(to_cents(amount)).alias("bronze_amount"),
    )


def _check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Check a foreign key by counting both sides in one aggregation, avoiding a skewed join on hot keys."""
    keys = union_by_name(
        [
            child_df.select(col(fk.column).alias("key"), lit(1).alias("child")),
            parent_df.select(col(fk.key).alias("key"), lit(1).alias("parent")),
        ]
    )
    key_counts = keys.groupBy("key").agg(
        F.count("child").alias("children"), F.count("parent").alias("parents")
    )
    is_missing = isnull("key") if fk.parent == "dates" else col("key") == UNKNOWN_ID
    is_orphan = ~is_missing & (col("parents") == 0)
    return key_counts.agg(
        lit(fk.child).alias("child_table"),
        lit(fk.parent).alias("parent_table"),
        _total(col("children")).alias("child_rows"),
        _total(when(is_missing, col("children"))).alias("missing_rows"),
        _total(when(is_orphan, col("children"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        _total(when(~is_missing & (col("children") == 0), col("parents"))).alias(
            "unused_parents"
        ),
    )


def _measure_foreign_key_delay(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    key_arrivals = union_by_name(
        [
            child_df.select(
                col(fk.column).alias("key"), col("drop_date").alias("named")
            ),
            parent_df.select(
                col(fk.key).alias("key"), col("drop_date").alias("delivered")
            ),
        ]
    )
    first_seen = key_arrivals.filter(isnotnull("key")).groupBy("key")
    first_seen = first_seen.agg(
        F.min("named").alias("named"), F.min("delivered").alias("delivered")
    )
    delay_days = datediff("delivered", "named")
    return first_seen.filter(isnotnull("named")).agg(
        lit(fk.child).alias("child_table"),
        lit(fk.parent).alias("parent_table"),
        F.count("*").alias("named_keys"),
        count_if(delay_days <= 0).alias("in_time"),
        count_if(delay_days.between(1, 7)).alias("within_week"),
        count_if(delay_days.between(8, 30)).alias("within_month"),
        count_if(delay_days > 30).alias("later"),
        count_if(delay_days.isNull()).alias("never"),
        F.max(when(delay_days > 0, delay_days)).alias("max_wait_days"),
    )
