"""Filters and aggregations of silver tables shared by several reports.

Pre-aggregating items and payments to order grain makes the later join one-to-one, so an order
with very many rows cannot skew it. Amounts are in integer cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from cartlake.functions.money import to_cents
from cartlake.operators.cleaning import UNKNOWN_ID
from cartlake.operators.joins import skew_join

# Labels for a missing dimension row and for a total. Silver strings are lowercase, so neither can collide.
NO_MATCH = "UNKNOWN"
TOTAL = "ALL"


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders whose ``order_date`` was parsed successfully."""
    return orders.filter(isnotnull("order_date"))


def filter_known_ids(df: DataFrame, *id_columns: str) -> DataFrame:
    """Drop rows in which any of ``id_columns`` holds the ``UNKNOWN_ID`` placeholder."""
    for column in id_columns:
        df = df.filter(col(column) != UNKNOWN_ID)
    return df


def items_per_order(items: DataFrame) -> DataFrame:
    """Aggregate items into ``item_count``, ``units`` and ``item_cents`` per order."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum("quantity").alias("units"),
        F.sum(to_cents("item_total")).alias("item_cents"),
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments into ``payment_count``, ``paid_cents`` and ``last_payment_date`` per order."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        F.sum(to_cents("payment_amount")).alias("paid_cents"),
        F.max("payment_date").alias("last_payment_date"),
    )


def with_category(df: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Add the product's ``category``. Unmatched rows get ``NO_MATCH``, or are dropped by an ``inner`` join."""
    joined = skew_join(df, products.select("product_id", "category"), "product_id", how)
    return joined.fillna({"category": NO_MATCH})
