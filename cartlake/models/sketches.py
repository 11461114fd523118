"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from cartlake.functions.dates import format_month
from cartlake.operators.cleaning import UNKNOWN_ID
from cartlake.operators.joins import skew_join
from cartlake.reports.grains import (
    TOTAL,
    filter_dated_orders,
    filter_known_ids,
    with_category,
)


def build_buyer_sketches(
    orders: DataFrame, items: DataFrame, products: DataFrame, precision: int = 15
) -> DataFrame:
    """Compute the exact ``line_count`` and a HyperLogLog ``sketch`` of buyers per month and category.

    A sketch has 2 ** ``precision`` registers: by default about 16 KB and a standard error of 0.6%.
    """
    buyers = filter_known_ids(filter_dated_orders(orders), "customer_id").select(
        "order_id", "customer_id", format_month("order_date").alias("order_month")
    )
    line_counts = (
        with_category(items.select("order_id", "product_id"), products)
        .groupBy("order_id", "category")
        .count()
    )
    return (
        skew_join(line_counts, buyers, "order_id")
        .groupBy("order_month", "category")
        .agg(
            F.sum("count").alias("line_count"),
            hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month, category, both and overall from :func:`build_buyer_sketches` output."""
    buyer_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    totals = sketches.cube("order_month", "category").agg(
        F.sum("line_count").alias("line_count"), buyer_count
    )
    return totals.fillna(TOTAL)


def item_total_quantiles(
    items: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate ``item_total`` percentiles per category and overall, within ``rank_error`` of the true rank."""
    quantiles = percentile_approx(
        "item_total", [percent / 100 for percent in percentiles], round(1 / rank_error)
    )
    percentile_cols = [
        quantiles[index].alias(f"p{percent}")
        for index, percent in enumerate(percentiles)
    ]
    lines = with_category(items.select("product_id", "item_total"), products)
    return (
        lines.rollup("category")
        .agg(count("*").alias("item_count"), *percentile_cols)
        .fillna(TOTAL)
    )


def find_hot_keys(
    df: DataFrame, table_name: str, columns: Sequence[str], threshold: float = 0.01
) -> DataFrame:
    """Find the hot keys in ``columns`` in a single scan, counting nulls as key 0.

    ``threshold`` is a fraction of all rows, and the frequent-items sketch's error is below 5% of it.
    Filtering at 75% of the threshold therefore returns every key that reaches the threshold and none
    below half of it.
    """
    top_k = lit(math.ceil(2 / threshold))
    max_tracked = lit(math.ceil(80 / threshold))
    sketches = [
        call_function(
            "approx_top_k", coalesce(name, lit(UNKNOWN_ID)), top_k, max_tracked
        ).alias(name)
        for name in columns
    ]
    return (
        df.agg(count("*").alias("table_rows"), *sketches)
        .unpivot("table_rows", list(columns), "column_name", "top")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            inline("top").alias("key_value", "estimated_rows"),
            "table_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * threshold * col("table_rows"))
    )
