"""Product recommendations based on segments of buyers with similar purchase histories.

The segments are a mixture model fitted by hard expectation maximisation: count each segment's
purchases, reassign every buyer to the segment whose other members best explain their purchases, and
repeat. Each buyer is then recommended their segment's most popular products. Training uses every
purchase and ranking covers every product, without a purchase self-join or a buyer-product cross join:
a pass produces at most one row per purchase and segment, even for a reseller who has bought everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cartlake.operators.joins import skew_join, union_by_name
from cartlake.operators.ordered import add_preceding_sums
from cartlake.operators.skew import find_hot_groups
from cartlake.reports.grains import filter_known_ids
from cartlake.sources.scratch import materialize

# Long rank sequences are split into blocks of this length to distribute them across tasks.
BLOCK_LENGTH = 4096
# Log-likelihood ratios are summed as integers so that segment assignment is independent of row order.
_FIXED_POINT_SCALE = 10**6


def recommend(
    orders: DataFrame,
    items: DataFrame,
    cutoff: dt.date,
    picks: int = 10,
    best_sellers: int = 20,
    segments: int = 128,
    passes: int = 3,
) -> DataFrame:
    """Recommend the top ``picks`` unpurchased products for each buyer as of ``cutoff``.

    The top ``best_sellers`` products by buyer count need no recommendation and are excluded. A product's
    score is its buyer count in the customer's segment (see :func:`segment_by_purchases`). Overall
    popularity breaks ties, including among products with no buyers in that segment.
    """
    purchases = materialize(_get_purchases(orders, items, cutoff))
    ranked = add_preceding_sums(
        purchases.groupBy("product_id").count(),
        [],
        [desc("count"), "product_id"],
        ahead=lit(1),
    )
    # From here on, `item` is a candidate's popularity rank. It is null for best sellers.
    candidates = ranked.select(
        "product_id", (col("ahead") - best_sellers).alias("item")
    ).filter("item >= 0")
    histories = segment_by_purchases(
        skew_join(purchases, candidates, "product_id", "left"), segments, passes
    )
    purchased = histories.filter(isnotnull("item"))
    segment_ranks = add_preceding_sums(
        materialize(_count_buyers(purchased)),
        ["segment"],
        [desc("buyers"), "item"],
        place=lit(1),
    )

    ranks = _required_ranking_depth(histories, picks)
    candidate_sets = [
        skew_join(ranks, segment_ranks, ["segment", "place"]),
        ranks.withColumn("item", col("place")),
    ]
    scored = (
        union_by_name([*candidate_sets, purchased.withColumn("owned", lit(1))])
        .groupBy("customer_id", "item")
        .agg(
            coalesce(F.max("buyers"), lit(0.0)).alias("score"),
            count("owned").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    # Spark applies the per-customer top-k limit within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "item")
    )
    top_k = scored.withColumn("pick_rank", rank).filter(col("pick_rank") <= picks)
    return skew_join(top_k, candidates, "item").select(
        "customer_id", "pick_rank", "product_id", "score"
    )


def segment_by_purchases(histories: DataFrame, segments: int, passes: int) -> DataFrame:
    """Add each buyer's ``segment`` to distinct (``customer_id``, ``item``) rows; fitting ignores null items.

    Segments are initialised by hashing the customer id. Buyers who share no items with any other buyer
    keep their initial segment.
    """
    initial_segment = pmod(xxhash64("customer_id"), lit(segments))
    histories = materialize(
        histories.select("customer_id", "item", initial_segment.alias("segment"))
    )
    hot_customers = find_hot_groups(histories, "customer_id")
    for _ in range(passes):
        purchased = histories.filter(isnotnull("item"))
        # One row per segment, so the broadcast size is bounded by `segments`.
        sizes = broadcast(
            purchased.groupBy(col("segment").alias("option")).agg(
                count("*").alias("purchases")
            )
        )
        other_buyers = col("buyers") - (col("option") == col("segment")).cast("int")
        mean_size = purchased.agg(count("*") / segments).scalar()
        # Log-likelihood ratio against a product unseen in the segment, with a pseudocount of size / mean size.
        log_ratio = ceil(
            log1p(other_buyers * mean_size / col("purchases")) * _FIXED_POINT_SCALE
        )
        assignments = union_by_name(
            candidates.join(sizes, "option")
            .filter(other_buyers > 0)
            .select("customer_id", "option", log_ratio.alias("evidence"))
            .groupBy("customer_id", "option")
            .agg(F.sum("evidence").alias("evidence"))
            .groupBy("customer_id")
            .agg(
                (F.max(col("evidence") * segments + col("option")) % segments).alias(
                    "choice"
                )
            )
            for candidates in _candidate_segments(purchased, segments, hot_customers)
        )
        joined = skew_join(histories, assignments, "customer_id", "left")
        histories = materialize(
            joined.select(
                "customer_id", "item", coalesce("choice", "segment").alias("segment")
            )
        )
    return histories


def _get_purchases(orders: DataFrame, items: DataFrame, cutoff: dt.date) -> DataFrame:
    past_orders = filter_known_ids(orders, "order_id", "customer_id").filter(
        col("order_date") <= cutoff
    )
    lines = (
        filter_known_ids(items, "product_id")
        .filter(col("quantity") > 0)
        .select("order_id", "product_id")
    )
    return (
        skew_join(lines, past_orders, "order_id")
        .select("customer_id", "product_id")
        .distinct()
    )


def _count_buyers(purchased: DataFrame) -> DataFrame:
    return purchased.groupBy("segment", "item").agg(count("*").alias("buyers"))


def _candidate_segments(
    purchased: DataFrame, segments: int, hot_customers: DataFrame | None
) -> list[DataFrame]:
    """Pair each purchase with every segment (``option``) in which the item has ``buyers``.

    Per-item counts are shuffled as compact arrays and exploded only after repartitioning by customer,
    so aggregating them needs no further shuffle. Hot customers, such as resellers, are returned
    separately: their purchases stay spread across partitions, where partial aggregation is effective.
    """
    entry = struct(
        col("segment").cast("byte" if segments <= 128 else "int").alias("option"),
        "buyers",
    )
    item_counts = (
        _count_buyers(purchased)
        .groupBy("item")
        .agg(sort_array(collect_list(entry)).alias("taste"))
    )
    item_counts = item_counts.selectExpr(
        "item", "taste.option AS options", "CAST(taste.buyers AS array<int>) AS counts"
    )
    non_skewed = (
        purchased
        if hot_customers is None
        else purchased.join(hot_customers, "customer_id", "left_anti")
    )
    parts = [skew_join(non_skewed, item_counts, "item").repartition("customer_id")]
    if hot_customers is not None:
        parts.append(
            skew_join(
                purchased.join(hot_customers, "customer_id", "left_semi"),
                item_counts,
                "item",
            )
        )
    return [
        part.select("*", posexplode("options").alias("at", "option")).withColumn(
            "buyers", expr("counts[at]")
        )
        for part in parts
    ]


def _required_ranking_depth(histories: DataFrame, picks: int) -> DataFrame:
    """Generate enough top rank positions per buyer to leave ``picks`` after excluding purchased items."""
    max_ranks = histories.groupBy("customer_id", "segment").agg(
        (count("item") + picks - 1).alias("last")
    )
    start = col("start")
    ranks = explode(sequence(start, least(start + BLOCK_LENGTH - 1, "last")))
    blocks = max_ranks.withColumn(
        "start", explode(sequence(lit(0), "last", lit(BLOCK_LENGTH)))
    )
    return blocks.hint("rebalance").select(
        "customer_id", "segment", ranks.alias("place")
    )
