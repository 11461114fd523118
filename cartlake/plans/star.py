"""Transformations that build the gold star schema from the silver tables.

``fact_orders`` has one row per item and payment of an order, so its amounts repeat across rows. To
sum amounts, use the order settlement or the payment allocation in :mod:`cartlake.reports.cash`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod

from cartlake.operators.cleaning import (
    LINEAGE_SCHEMA,
    select_columns,
    select_and_rename,
)
from cartlake.operators.common_rows import DeferredLookup
from cartlake.operators.joins import (
    assign_tasks,
    skew_join,
    is_broadcastable,
    join_children,
    lookup,
    compute_salt_grid,
)
from cartlake.operators.keys import KeySet
from cartlake.session import map_concurrently, shuffle_partitions
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import PARTITION_LABEL_COLUMN, repartition_for_write

Silver = Mapping[str, DataFrame]

_FACTS = ("orders", "order_items", "payments")
SOURCES = ("customers", "products", "dates", *_FACTS)
CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "full_name", "email", "join_date")
# Target task size. Each task sorts the orders, items and payments of the fact rows that it writes.
_ROWS_PER_TASK = 400_000

# The columns of fact_orders with their default types. Downstream consumers rely on this order.
FACT_COLUMNS = {
    "order_id": "long",
    "order_date": "date",
    "customer_id": "long",
    "order_total_amount": "double",
    "order_item_id": "long",
    "product_id": "long",
    "order_item_quantity": "int",
    "order_item_unit_price": "double",
    "order_item_total_amount": "double",
    "product_name": "string",
    "product_category": "string",
    "product_list_price": "double",
    "customer_first_name": "string",
    "customer_last_name": "string",
    "customer_full_name": "string",
    "customer_email": "string",
    "customer_join_date": "date",
    "order_day_of_week": "string",
    "order_month": "string",
    "order_year": "int",
    "payment_id": "long",
    "payment_date": "date",
    "payment_amount": "double",
    "ingestion_timestamp": "timestamp",
    "source_table": "string",
}
FACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items()
)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, the only one that keeps its lineage columns."""
    return customers.select("customer_id", *CUSTOMER_ATTRIBUTES, *LINEAGE_SCHEMA.names)


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension with the column names that dashboards use."""
    return select_and_rename(
        products,
        "product_id",
        "product_name",
        product_category="category",
        product_price="price",
    )


def dim_dates(dates: DataFrame) -> DataFrame:
    """Build the date dimension. Despite its name, ``month_number`` holds the lower-case month name."""
    return select_and_rename(
        dates,
        date_key="date",
        day_of_week="day_of_week",
        month_number="month",
        year_number="year",
    )


def order_headers(orders: DataFrame) -> DataFrame:
    """Select the order-level columns of the fact table, including lineage."""
    columns = ("order_id", "order_date", "customer_id", *LINEAGE_SCHEMA.names)
    return select_and_rename(orders, *columns, order_total_amount="total_amount")


def order_lines(items: DataFrame) -> DataFrame:
    """Select the item-level columns of the fact table."""
    return select_and_rename(
        items,
        "order_id",
        "order_item_id",
        "product_id",
        order_item_quantity="quantity",
        order_item_unit_price="price",
        order_item_total_amount="item_total",
    )


def order_payments(payments: DataFrame) -> DataFrame:
    """Select the payment columns of the fact table."""
    return payments.select("order_id", "payment_id", "payment_date", "payment_amount")


def product_details(products: DataFrame) -> DataFrame:
    """Select the product columns of the fact table."""
    return dim_products(products).withColumnRenamed(
        "product_price", "product_list_price"
    )


def lookup_product(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's name, category and list price; null for unmatched products."""
    return lookup(rows, product_details(products), "product_id")


def lookup_customer(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's attributes, each prefixed ``customer_``; null for unmatched customers."""
    lookup_df = select_and_rename(
        customers,
        "customer_id",
        **{f"customer_{name}": name for name in CUSTOMER_ATTRIBUTES},
    )
    return lookup(rows, lookup_df, "customer_id")


def lookup_date(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the order date's calendar attributes; null for null or unmatched dates."""
    lookup_df = select_and_rename(
        dates,
        order_date="date",
        order_day_of_week="day_of_week",
        order_month="month",
        order_year="year",
    )
    return lookup(rows, lookup_df, "order_date")


# Join dates before customers so that the wider customer columns go through one less shuffle.
_LOOKUPS = {
    "dates": lookup_date,
    "customers": lookup_customer,
    "products": lookup_product,
}


def filter_to_orders(silver: Silver, order_keys: KeySet) -> Silver:
    """Filter the ``silver`` facts to ``order_keys``, scanning each table once and materialising the matches.

    Filtering on a key set too large to broadcast would shuffle the items and payments, which
    :func:`fact_orders` does anyway. In that case they are only pre-filtered at the scan, and its
    join drops the remaining unmatched rows.
    """
    if not order_keys.is_broadcast:
        prefiltered = {
            name: order_keys.near(silver[name]) for name in ("order_items", "payments")
        }
        return {
            **silver,
            **prefiltered,
            "orders": materialize(order_keys.find(silver["orders"])),
        }
    filtered = map_concurrently(
        order_keys.rows.sparkSession,
        lambda name: materialize(order_keys.find(silver[name])),
        _FACTS,
    )
    return {**silver, **dict(zip(_FACTS, filtered))}


def fact_orders(silver: Silver, partition: Column | None = None) -> DataFrame:
    """Build the denormalised fact rows for all silver orders, partitioned for writing if ``partition`` is given.

    An order with i items and p payments yields i * max(p, 1) rows, joined in a single stage on
    ``order_id``; skewed orders are salted in both the join and the write. Broadcastable dimensions
    are joined last, so that their string columns are never shuffled. Larger ones are joined first,
    before the fan-out, except for the most frequent products, whose lookup is deferred.
    When the items are too large to broadcast, they and the payments are co-partitioned by the task
    that will write their order, and joined in write order. The wide rows then need no shuffle or
    sort, and include ``PARTITION_LABEL_COLUMN`` for :meth:`Table.stage`. The inputs are sampled
    and counted up front, so they should be stored tables.
    """
    headers, lines = order_headers(silver["orders"]), order_lines(silver["order_items"])
    payments = order_payments(silver["payments"])
    salt_grid = compute_salt_grid(lines, payments, "order_id")

    broadcast_dims = {name for name in _LOOKUPS if is_broadcastable(silver[name])}
    num_tasks = deferred_lookup = None
    if partition is not None and not is_broadcastable(silver["order_items"]):
        spark = lines.sparkSession
        line_count = lines.count()
        min_tasks = (
            spark.sparkContext.defaultParallelism
            if salt_grid is None
            else shuffle_partitions(spark)
        )
        num_tasks = max(min_tasks, max(line_count, payments.count()) // _ROWS_PER_TASK)
        if "products" not in broadcast_dims:
            deferred_lookup = DeferredLookup.of(
                product_details(silver["products"]), "product_id", lines, line_count
            )
        headers = assign_tasks(headers, "order_id", partition, num_tasks)
        lines, payments = (
            skew_join(
                df,
                headers.select("order_id", PARTITION_LABEL_COLUMN, "_task"),
                "order_id",
            )
            for df in (lines, payments)
        )

    headers = _join_dimensions(headers, silver, {"customers", "dates"} - broadcast_dims)
    lines = (
        deferred_lookup.look_up_rare(lines)
        if deferred_lookup
        else _join_dimensions(lines, silver, {"products"} - broadcast_dims)
    )
    df = join_children(headers, lines, payments, "order_id", salt_grid, num_tasks)
    if deferred_lookup:
        df = deferred_lookup.look_up_common(df)
    if partition is not None and num_tasks is None:
        num_salts = lit(1)
        if salt_grid is not None:
            df, num_salts = df.join(salt_grid, "order_id", "left"), greatest(
                col("_height") * col("_width"), num_salts
            )
        df = repartition_for_write(
            df, partition, pmod(F.hash("order_item_id", "payment_id"), num_salts)
        )
    return select_columns(
        _join_dimensions(df, silver, broadcast_dims),
        *FACT_COLUMNS,
        *([] if num_tasks is None else [PARTITION_LABEL_COLUMN]),
    )


def _join_dimensions(
    rows: DataFrame, silver: Silver, dimensions: set[str]
) -> DataFrame:
    for name, lookup_fn in _LOOKUPS.items():
        if name in dimensions:
            rows = lookup_fn(rows, silver[name])
    return rows
