"""Product reports: sales rankings, pricing and market basket analysis."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    trunc,
    unix_date,
    when,
)

from cartlake.functions.money import to_cents, from_cents
from cartlake.operators.as_of import join_as_of
from cartlake.operators.baskets import Baskets
from cartlake.operators.joins import skew_join, semi_join, union_by_name
from cartlake.operators.ordered import add_group_sums, add_preceding_sums
from cartlake.reports.grains import filter_dated_orders, filter_known_ids
from cartlake.session import shuffle_partitions
from cartlake.sources.scratch import (
    create_local_dataframe,
    materialize,
    materialize_with_count,
)


def top_by_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products per category and quarter, with their prior-quarter rank.

    Catalogue products are ranked by revenue, with ties broken by the lowest id. All products are
    ranked before filtering, since a top product's prior rank may be outside the top N.
    """
    quarters = filter_dated_orders(orders).select(
        "order_id", trunc("order_date", "quarter").alias("quarter_start")
    )
    sales = materialize(
        skew_join(filter_known_ids(items, "product_id"), quarters, "order_id")
        .groupBy("quarter_start", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(to_cents("item_total")).alias("cents"),
        )
        .join(products.select("product_id", "category", "product_name"), "product_id")
    )
    by_revenue = [desc("cents"), "product_id"]
    ranked = materialize(
        add_preceding_sums(
            sales, ["quarter_start", "category"], by_revenue, ahead=lit(1)
        )
    )
    rank = (col("ahead") + 1).cast("int")
    prior_ranks = ranked.select(
        add_months("quarter_start", 3).alias("quarter_start"),
        "product_id",
        rank.alias("prior_rank"),
    )
    return (
        ranked.filter(rank <= top_n)
        .join(prior_ranks, ["quarter_start", "product_id"], "left")
        .select(
            "quarter_start",
            "category",
            rank.alias("revenue_rank"),
            "product_id",
            "product_name",
            "units",
            from_cents("cents").alias("revenue"),
            "prior_rank",
        )
    )


def abc_classes(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes.

    A product is ``A`` if the cumulative revenue share of higher-ranked products is below ``a_percent``,
    ``B`` if it is below ``b_percent``, and ``C`` otherwise. Products without positive revenue are excluded.
    """
    revenue = col("cents")
    sales = (
        filter_known_ids(items, "product_id")
        .groupBy("product_id")
        .agg(F.sum(to_cents("item_total")).alias("cents"))
    )
    ranked = add_group_sums(
        sales.filter(revenue > 0),
        [],
        [revenue.desc(), "product_id"],
        before={"ahead": lit(1), "held": revenue},
        overall={"total": revenue},
    )
    preceding_revenue = col("held")
    total_revenue = col("total")
    abc_class = (
        when(
            from_cents(preceding_revenue) * 100 < from_cents(total_revenue) * a_percent,
            "A",
        )
        .when(
            from_cents(preceding_revenue) * 100 < from_cents(total_revenue) * b_percent,
            "B",
        )
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        from_cents(revenue).alias("revenue"),
        (col("ahead") + 1).alias("revenue_rank"),
        ((preceding_revenue + revenue) / total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def list_price_as_of(
    orders: DataFrame, items: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Join each order item to the list price as of its order date and compute the discount."""
    sales = skew_join(items, orders.select("order_id", "order_date"), "order_id")
    discount = col("quantity") * (to_cents("list_price") - to_cents("price"))
    return (
        join_as_of(
            sales,
            list_prices(raw_products),
            "product_id",
            "order_date",
            "list_price_date",
        )
        .select(
            "order_item_id",
            "product_id",
            "order_date",
            "quantity",
            "price",
            "list_price",
            "list_price_date",
        )
        .withColumn("discount_amount", from_cents(discount))
    )


def list_prices(raw_products: DataFrame) -> DataFrame:
    """Return the minimum non-null price per product and drop date as ``list_price``."""
    priced_products = raw_products.dropna(subset=["product_id", "price"])
    return priced_products.groupBy(
        "product_id", col("drop_date").alias("list_price_date")
    ).agg(F.min("price").alias("list_price"))


def price_change_effects(
    orders: DataFrame, items: DataFrame, raw_products: DataFrame, days: int = 28
) -> DataFrame:
    """Return each list price change with the units sold in the ``days`` before and after it.

    The "after" window includes the change date. ``days_before`` and ``days_after`` count the days in
    each window on which the shop had any sales. Windows are truncated at the edges of the data, so
    compare units per day rather than total units.
    Sales are pre-aggregated by day, which bounds the window size even for high-volume products.
    """
    previous_price = lag("list_price").over(
        Window.partitionBy("product_id").orderBy("list_price_date")
    )
    prices = list_prices(raw_products).select(
        "product_id",
        col("list_price_date").alias("day"),
        previous_price.alias("old_price"),
        "list_price",
    )
    order_days = filter_dated_orders(orders).select(
        "order_id", col("order_date").alias("day")
    )
    sold_items = skew_join(items.filter(col("quantity") > 0), order_days, "order_id")
    sales = materialize(
        sold_items.groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))
    )
    day_offsets = (
        sales.select("day")
        .distinct()
        .withColumn("gap", explode(sequence(lit(-days), lit(days - 1))))
    )
    trading_day_counts = day_offsets.groupBy(
        date_sub("day", "gap").alias("changed_on")
    ).agg(
        count_if(col("gap") < 0).alias("days_before"),
        count_if(col("gap") >= 0).alias("days_after"),
    )
    product_window = Window.partitionBy("product_id").orderBy(unix_date("day"))
    effects = (
        union_by_name([sales, prices.filter(col("old_price") != col("list_price"))])
        .select(
            "product_id",
            col("day").alias("changed_on"),
            "old_price",
            col("list_price").alias("new_price"),
            F.sum("units")
            .over(product_window.rangeBetween(-days, -1))
            .alias("units_before"),
            F.sum("units")
            .over(product_window.rangeBetween(0, days - 1))
            .alias("units_after"),
        )
        .filter(isnotnull("new_price"))
    )
    count_cols = ["units_before", "units_after", "days_before", "days_after"]
    return skew_join(effects, trading_day_counts, "changed_on", "left").fillna(
        0, count_cols
    )


def distinct_basket_items(items: DataFrame) -> DataFrame:
    """Return distinct order (``basket``) and product (``item``) pairs with known ids and a positive quantity."""
    valid_items = filter_known_ids(items, "order_id", "product_id").filter(
        col("quantity") > 0
    )
    return (
        valid_items.select("order_id", "product_id").toDF("basket", "item").distinct()
    )


def pair_affinity(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift.

    Confidence is the share of one product's orders that also contain the other, computed in both
    directions. Lift is the ratio of observed co-occurrence to that expected under independence.
    """
    baskets = Baskets(distinct_basket_items(items))
    item_counts = baskets.members.groupBy("item").count()
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    pair_orders = col("pair_orders")
    total_orders = baskets.members.agg(count_distinct("basket")).scalar()
    return pairs.withColumns(
        {
            "confidence_ab": pair_orders / col("orders_a"),
            "confidence_ba": pair_orders / col("orders_b"),
            "lift": pair_orders.cast("double")
            * total_orders
            / (col("orders_a").cast("double") * col("orders_b")),
        }
    )


def copurchase_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the product co-purchase graph.

    Each edge is weighted by the number of orders containing both products. Scores sum to 1.
    Products that were never bought with another product get no score.
    """
    return (
        Baskets(distinct_basket_items(items))
        .page_rank(iterations, damping)
        .withColumnRenamed("item", "product_id")
    )


def frequent_itemsets(
    items: DataFrame, min_orders: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return itemsets in at least ``min_orders`` orders with support of at least ``1 / support_denominator``.

    Infrequent products are filtered out before baskets are collected for FP-growth. At most
    ``support_denominator`` times the mean basket size remain, which bounds the largest basket.
    """
    spark = items.sparkSession
    basket_items = materialize(distinct_basket_items(items))
    total_orders = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, -(-total_orders // support_denominator))
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    baskets, basket_count = materialize_with_count(
        semi_join(basket_items, frequent_items, "item")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    if basket_count:
        # FPGrowth rounds the minimum count up, so subtract 0.5 to keep itemsets exactly at the threshold.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count,
            numPartitions=shuffle_partitions(spark),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    else:
        itemsets = create_local_dataframe(spark, [], "items array<long>, freq long")
    return itemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / total_orders).alias("support"),
    )
