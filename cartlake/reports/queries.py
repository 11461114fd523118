"""Named queries that build the dashboard tables from a folder of shop data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.dates import format_month
from cartlake.reports import cash, customers, products, revenue
from cartlake.shop import FACTS, Shop
from cartlake.sources.scratch import scratch_folder
from cartlake.sources.tables import Table

YEAR_END = dt.date(2023, 12, 31)


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily orders, units and revenue, with rolling, year-to-date and prior-year revenue."""
    shop = Shop(spark, folder)
    return revenue.daily_trend(shop.silver("orders"), shop.silver("order_items"))


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly KPIs for orders, order value, buyers, growth and cash."""
    shop = Shop(spark, folder)
    return revenue.monthly_kpis(shop.silver("orders"), shop.silver("payments"))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by year, month, weekday and category, with all subtotals."""
    return revenue.cube(
        *map(Shop(spark, folder).silver, ("orders", "order_items", "products", "dates"))
    )


def revenue_by_state_and_city(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yearly order value by the customer's current state and city."""
    shop = Shop(spark, folder)
    return revenue.by_state_and_city(
        shop.silver("orders"), shop.side_table("customer_profiles")
    )


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact monthly percentiles of order value for guests and known customers."""
    return revenue.order_value_percentiles(Shop(spark, folder).silver("orders"))


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an order-grain table with additive order, item and payment totals."""
    table = Table(spark, scratch_folder(spark, "order_settlement"))
    table.replace(
        cash.compute_order_balances(
            *map(Shop(spark, folder).silver, ("orders", "order_items", "payments"))
        )
    )
    return table.read()


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments across its items, exact to the cent."""
    return cash.allocate_payments(
        *Shop(spark, folder).stored_silver("order_items", "payments").values()
    )


def double_charge_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments that duplicate an earlier payment under a different id."""
    return cash.find_double_charges(
        Shop(spark, folder).stored_silver("payments")["payments"]
    )


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return outstanding balances by age at each month end."""
    shop = Shop(spark, folder)
    return cash.receivables_aging(shop.silver("orders"), shop.silver("payments"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's orders, spend, amount paid, longest gap between orders and top category."""
    table_names = ("customers", "orders", "order_items", "payments", "products")
    return customers.lifetime_value(*map(Shop(spark, folder).silver, table_names))


def customer_rfm_scores(
    spark: SparkSession, folder: str, day: dt.date = YEAR_END
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Shop(spark, folder).silver("orders"), day)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly retention rate of each first-order cohort."""
    return customers.cohort_retention(Shop(spark, folder).silver("orders"))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct buyers over the trailing 1, 7, 30 and 90 days."""
    return customers.rolling_active(Shop(spark, folder).silver("orders"))


def signup_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Count each month's new customers who order, pay and reorder within 90 days."""
    return customers.signup_conversion(
        *map(Shop(spark, folder).silver, ("customers", "orders", "payments"))
    )


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer ids into buyer identities by shared email address."""
    return customers.identity_clusters(Shop(spark, folder).raw("customers"))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each category and quarter."""
    return products.top_by_category(
        *map(Shop(spark, folder).silver, ("orders", "order_items", "products"))
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    return products.abc_classes(Shop(spark, folder).silver("order_items"))


def order_items_list_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order item to the list price as of its order date."""
    shop = Shop(spark, folder)
    return products.list_price_as_of(
        shop.silver("orders"), shop.silver("order_items"), shop.raw("products")
    )


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift."""
    return products.pair_affinity(Shop(spark, folder).silver("order_items"))


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return products.copurchase_rank(Shop(spark, folder).silver("order_items"))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    return products.frequent_itemsets(Shop(spark, folder).silver("order_items"))


def fact_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a fact table at order-item grain, with additive revenue and cash measures."""
    table = Table(
        spark,
        scratch_folder(spark, "fact_order_lines"),
        partition_by=format_month("order_date"),
    )
    table.replace(
        cash.order_line_facts(*Shop(spark, folder).stored_silver(*FACTS).values())
    )
    return table.read()


def days_to_full_payment(
    spark: SparkSession, folder: str, day: dt.date = YEAR_END
) -> DataFrame:
    """Compute time to full payment by order quarter, accounting for orders that are still open."""
    shop = Shop(spark, folder)
    return cash.days_to_full_payment(
        shop.silver("orders"), shop.silver("payments"), day
    )


def revenue_bridge(
    spark: SparkSession, folder: str, year: int = YEAR_END.year
) -> DataFrame:
    """Split each category's year-over-year revenue change into volume, price, new and lost products."""
    return revenue.price_volume_bridge(
        *map(Shop(spark, folder).silver, ("orders", "order_items", "products")), year
    )


def price_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each list price change with the units sold in the four weeks before and after it."""
    shop = Shop(spark, folder)
    return products.price_change_effects(
        shop.silver("orders"), shop.silver("order_items"), shop.raw("products")
    )
