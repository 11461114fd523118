"""Order anomaly scoring with histogram-based outlier detection (HBOS; Goldstein and Dengel, 2012).

Each order feature is binned on a logarithmic scale, and an order scores higher the rarer its bins
are among valid orders. Unlike a z-score, this handles features that are almost always exactly
zero, such as the difference between an order's total and the sum of its items.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    expr,
    greatest,
    lit,
    log1p,
    log2,
    nullif,
    signum,
    struct,
    try_element_at,
)

from cartlake.operators.cleaning import UNKNOWN_ID
from cartlake.quality import quarantine
from cartlake.sources.scratch import materialize

# SQL expression for each feature, evaluated on the order balances.
FEATURES = {
    "total": "total_amount",
    "basket_size": "item_count",
    "value_per_item": "items_amount / greatest(item_count, 1)",
    "total_vs_items": "total_amount - items_amount",
    "payment_count": "payment_count",
    "paid_vs_total": "10 * balance / greatest(abs(total_amount), 1)",
}


def score_orders(order_balances: DataFrame, rare_one_in: int = 2000) -> DataFrame:
    """Compute an anomaly score for each order from :func:`cartlake.reports.cash.compute_order_balances`.

    Orders that pass the quarantine rules (``passes_rules``) form the baseline. ``anomaly_score`` sums the
    features' negative log-likelihoods, in nats, and ``oddest_trait`` names the top contributor. ``is_anomaly``
    flags orders that pass the rules but fall in a feature bin with a frequency below ``1 / rare_one_in``.
    """
    with_null_ids = order_balances.withColumn(
        "customer_id", nullif("customer_id", lit(UNKNOWN_ID))
    )
    bins = [
        _signed_log_bin(expr(expression).cast("double")).alias(name)
        for name, expression in FEATURES.items()
    ]
    passes_rules = quarantine.quarantine_reason("orders").isNull().alias("passes_rules")
    binned = materialize(with_null_ids.select("order_id", passes_rules, *bins))
    baseline = binned.filter("passes_rules").unpivot([], list(FEATURES), "trait", "bin")
    # A double has at most a few thousand logarithmic bins, which bounds the size of the model.
    histograms = {name: {} for name in FEATURES}
    for name, bin_id, count in baseline.groupBy("trait", "bin").count().collect():
        histograms[name][bin_id] = count
    scored = binned.withColumns(
        {
            name: _negative_log_likelihood(col(name), histogram)
            for name, histogram in histograms.items()
        }
    )
    top_feature = greatest(
        *[
            struct(col(name).alias("surprise"), lit(name).alias("trait"))
            for name in FEATURES
        ]
    )
    return scored.select(
        "order_id",
        "passes_rules",
        sum(map(col, FEATURES)).alias("anomaly_score"),
        top_feature["trait"].alias("oddest_trait"),
        (col("passes_rules") & (top_feature["surprise"] > math.log(rare_one_in))).alias(
            "is_anomaly"
        ),
    )


def _signed_log_bin(value: Column) -> Column:
    """Return the signed log2 bin of ``value``, with zero mapped to bin 0."""
    return (signum(value) * ceil(log2(1 + F.abs(value)))).cast("int")


def _negative_log_likelihood(bin_id: Column, histogram: Mapping[int, int]) -> Column:
    """Return the negative log of the smoothed fraction of baseline orders in ``bin_id``."""
    counts = create_map(
        *[lit(value) for entry in (histogram or {0: 0}).items() for value in entry]
    )
    return math.log1p(sum(histogram.values())) - log1p(
        coalesce(try_element_at(counts, bin_id), lit(0))
    )
