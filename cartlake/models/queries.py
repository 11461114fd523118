"""Named queries that run the approximate aggregations and models on a folder of shop data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartlake.models import (
    anomalies,
    buyers,
    categories,
    demand,
    recommendations,
    sampling,
    sketches,
)
from cartlake.operators.joins import union_by_name
from cartlake.reports.cash import compute_order_balances
from cartlake.reports.queries import YEAR_END, order_items_list_price_as_of
from cartlake.shop import FACTS, Shop
from cartlake.sources.scratch import scratch_folder
from cartlake.sources.tables import Table

THIRD_QUARTER_END = dt.date(2023, 9, 30)

# Join keys for each fact feed.
JOIN_KEYS = {
    "orders": ["customer_id"],
    "order_items": ["product_id", "order_id"],
    "payments": ["order_id"],
}


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers by month and category, with totals, from stored sketches."""
    table = Table(spark, scratch_folder(spark, "buyer_summaries"))
    table.replace(
        sketches.build_buyer_sketches(
            *map(Shop(spark, folder).silver, ("orders", "order_items", "products"))
        )
    )
    return sketches.estimate_buyers(table.read())


def approx_item_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of line item totals per category."""
    shop = Shop(spark, folder)
    return sketches.item_total_quantiles(
        shop.silver("order_items"), shop.silver("products")
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot customer, product and order keys in the raw fact feeds."""
    shop = Shop(spark, folder)
    return union_by_name(
        sketches.find_hot_keys(shop.raw(name), name, columns)
        for name, columns in JOIN_KEYS.items()
    )


def consistent_order_sample(
    spark: SparkSession, folder: str, rate: float = 0.05, seed: int = 0
) -> DataFrame:
    """Write a sample of complete orders and return each order's row counts in the three fact tables."""
    facts = Shop(spark, folder).raw_tables(*FACTS)
    sample = sampling.store_sample(
        spark, facts, scratch_folder(spark, "sample"), rate, seed
    )
    count_cols = {
        "orders": "order_rows",
        "order_items": "item_rows",
        "payments": "payment_rows",
    }
    combined = union_by_name(
        sample[name].select("order_id", lit(1).alias(col))
        for name, col in count_cols.items()
    )
    return combined.groupBy("order_id").agg(
        *[count(col).alias(col) for col in count_cols.values()]
    )


def product_recommendations(
    spark: SparkSession,
    folder: str,
    cutoff: dt.date = THIRD_QUARTER_END,
    segments: int = 128,
    passes: int = 3,
) -> DataFrame:
    """Recommend ten products per customer, excluding best sellers."""
    orders, items = map(Shop(spark, folder).silver, ("orders", "order_items"))
    return recommendations.recommend(
        orders, items, cutoff, segments=segments, passes=passes
    )


def customer_segments(
    spark: SparkSession, folder: str, day: dt.date = YEAR_END
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return buyers.segment_buyers(Shop(spark, folder).silver("orders"), day)


def repeat_purchase_scores(
    spark: SparkSession, folder: str, cutoff: dt.date = THIRD_QUARTER_END
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days."""
    return buyers.repeat_purchase_scores(Shop(spark, folder).silver("orders"), cutoff)


def category_demand_forecast(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2023, 12, 3)
) -> DataFrame:
    """Return a four-week forecast of daily units per category, alongside actual sales."""
    return demand.forecast_units(
        *map(Shop(spark, folder).silver, ("orders", "order_items", "products")), cutoff
    )


def product_category_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every product's category with a model trained on the names of labelled products."""
    return categories.impute_categories(
        Shop(spark, folder).stored_silver("products")["products"]
    )


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Regress quantity ordered on discount for each category."""
    return demand.discount_response(
        order_items_list_price_as_of(spark, folder),
        Shop(spark, folder).silver("products"),
    )


def order_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each order's total, basket and payments for anomalies beyond the fixed quarantine rules."""
    return anomalies.score_orders(
        compute_order_balances(*map(Shop(spark, folder).silver, FACTS))
    )
