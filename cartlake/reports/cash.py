"""Reports that match orders to payments, at grains where amounts are additive."""

from __future__ import annotations

import datetime as dt
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    last_day,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    trunc,
    when,
)

from cartlake.functions.dates import month_from_index, month_index
from cartlake.functions.money import to_cents, from_cents, prorate, sum_money
from cartlake.operators.joins import skew_join, union_by_name
from cartlake.operators.ordered import add_group_sums, add_preceding_max
from cartlake.reports.grains import (
    filter_dated_orders,
    items_per_order,
    filter_known_ids,
    payments_per_order,
)

# Aging buckets for open orders, mapped to their lower bound in days.
AGE_BUCKETS = {"0-30": 0, "31-60": 31, "61-90": 61, "91+": 91}


def compute_order_balances(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order with its total, item and payment aggregates, balance and status.

    The balance is the total minus all payments, including refunds. An order is ``settled`` if the
    balance is 0, ``overpaid`` if it is negative, ``unpaid`` if its payments sum to 0 or less, and
    otherwise ``part_paid``.
    """
    total = to_cents("total_amount")
    paid = col("paid_cents")
    status = (
        when(paid == total, "settled")
        .when(paid > total, "overpaid")
        .when(paid <= 0, "unpaid")
        .otherwise("part_paid")
    )
    return (
        orders.join(items_per_order(items), "order_id", "left")
        .join(payments_per_order(payments), "order_id", "left")
        .fillna(0, ["item_count", "item_cents", "payment_count", "paid_cents"])
        .select(
            "order_id",
            "customer_id",
            "order_date",
            from_cents(total).alias("total_amount"),
            "item_count",
            from_cents("item_cents").alias("items_amount"),
            "payment_count",
            from_cents(paid).alias("paid_amount"),
            "last_payment_date",
            (col("item_cents") == total).alias("items_match"),
            from_cents(total - paid).alias("balance"),
            status.alias("status"),
        )
    )


def allocate_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply :func:`with_allocated_cash` to the items with a positive total and a known order id."""
    lines = filter_known_ids(items, "order_id").filter(col("item_total") > 0)
    allocated = with_allocated_cash(
        lines.select("order_item_id", "order_id", "product_id", "item_total"), payments
    )
    return allocated.withColumn("item_total", from_cents(to_cents("item_total")))


def with_allocated_cash(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``allocated_amount`` by prorating each order's payments across its items with a positive total.

    Each allocation is the difference between consecutive rounded cumulative shares, so allocations
    sum exactly to the amount paid. If no item has a positive total, the payments are split evenly.
    """
    item_cents = greatest(to_cents("item_total"), lit(0))
    is_item = isnotnull("order_item_id").cast("long")
    running_totals = add_group_sums(
        union_by_name(
            [items, payments.select("order_id", "payment_id", "payment_amount")]
        ),
        ["order_id"],
        ["order_item_id", "payment_id"],
        before={"before": item_cents, "items_before": is_item},
        overall={
            "whole": item_cents,
            "all_items": is_item,
            "paid": to_cents("payment_amount"),
        },
    )
    value_weights = (running_totals.before, item_cents, running_totals.whole)
    equal_weights = (running_totals.items_before, 1, running_totals.all_items)
    preceding_weight, item_weight, total_weight = (
        when(running_totals.whole > 0, weight).otherwise(fallback)
        for weight, fallback in zip(value_weights, equal_weights)
    )
    allocated_cents = prorate(
        running_totals.paid, preceding_weight + item_weight, total_weight
    ) - prorate(running_totals.paid, preceding_weight, total_weight)
    return running_totals.filter(isnotnull("order_item_id")).select(
        *items.columns, from_cents(allocated_cents).alias("allocated_amount")
    )


def order_line_facts(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per item in ``fact_orders``, with all dimension keys and additive amounts."""
    lines = items.select(
        "order_item_id", "order_id", "product_id", "quantity", "item_total"
    )
    lines = with_allocated_cash(lines, payments).withColumn(
        "item_total", from_cents(to_cents("item_total"))
    )
    return skew_join(
        lines, orders.select("order_id", "order_date", "customer_id"), "order_id"
    )


def days_to_full_payment(
    orders: DataFrame, payments: DataFrame, as_of_date: dt.date
) -> DataFrame:
    """Estimate the share of each quarter's orders paid in full within ``days``, as of ``as_of_date``.

    Uses the Kaplan-Meier estimator: ``still_open`` orders are right-censored at ``as_of_date``, so
    recent quarters are not penalized for their shorter observation period.
    """
    billed = filter_known_ids(orders, "order_id").filter(
        (col("order_date") <= as_of_date) & (col("total_amount") > 0)
    )
    payments_by_day = payments.filter(col("payment_date") <= as_of_date).groupBy(
        "order_id", "payment_date"
    )
    cumulative_paid = F.sum(F.sum(to_cents("payment_amount"))).over(
        Window.partitionBy("order_id").orderBy("payment_date")
    )
    outcomes = (
        billed.join(
            payments_by_day.agg(cumulative_paid.alias("paid")), "order_id", "left"
        )
        .groupBy("order_id", "order_date")
        .agg(
            F.min(
                when(col("paid") >= to_cents("total_amount"), col("payment_date"))
            ).alias("paid_on")
        )
    )
    duration_days = greatest(
        datediff(coalesce("paid_on", lit(as_of_date)), "order_date"), lit(0)
    )
    event_counts = outcomes.groupBy(
        trunc("order_date", "quarter").alias("quarter_start"),
        duration_days.alias("days"),
    ).agg(
        count("paid_on").alias("paid"), count_if(isnull("paid_on")).alias("still_open")
    )
    quarter_window = Window.partitionBy("quarter_start")
    at_risk_count = F.sum(col("paid") + col("still_open")).over(
        quarter_window.orderBy(desc("days"))
    )
    unpaid_share = product(1 - col("paid") / col("waiting")).over(
        quarter_window.orderBy("days")
    )
    return event_counts.withColumn("waiting", at_risk_count).withColumn(
        "paid_share", 1 - unpaid_share
    )


def find_double_charges(payments: DataFrame, within_days: int = 3) -> DataFrame:
    """Find payments with the same order and amount as an earlier payment but a different id.

    Deduplication by key cannot catch these. Only positive, dated payments with known ids are checked.
    A duplicate falls within ``within_days`` of the previous match, which may itself be a duplicate.
    """
    charges = (
        filter_known_ids(payments, "payment_id", "order_id")
        .filter(isnotnull("payment_date") & (col("payment_amount") > 0))
        .select("payment_id", "order_id", "payment_date", "payment_amount")
    )
    sort_columns = ["payment_date", "payment_id"]
    with_previous = add_preceding_max(
        charges,
        ["order_id", "payment_amount"],
        sort_columns,
        previous=struct(*sort_columns),
    )
    return with_previous.select(
        *charges.columns,
        col("previous.payment_id").alias("previous_payment_id"),
        datediff("payment_date", "previous.payment_date").alias("gap_days"),
    ).filter(col("gap_days") <= within_days)


def receivables_aging(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the count and outstanding balance of open orders at each month end, by aging bucket.

    An order's balance and bucket stay constant over an interval of months. Identical intervals are
    aggregated first, so only the aggregates, not the orders, are exploded to one row per month.
    """
    orders = filter_known_ids(filter_dated_orders(orders), "order_id").withColumn(
        "month", month_index("order_date")
    )
    billed = orders.select(
        "order_id", "month", to_cents("total_amount").alias("change"), "order_date"
    )
    paid = payments.filter(isnotnull("payment_date")).select(
        "order_id",
        month_index("payment_date").alias("month"),
        (-to_cents("payment_amount")).alias("change"),
    )
    balance_changes = (
        union_by_name([billed, paid])
        .groupBy("order_id", "month")
        .agg(F.sum("change").alias("change"), F.max("order_date").alias("order_date"))
    )
    order_window = Window.partitionBy("order_id").orderBy("month")
    balances = balance_changes.select(
        "month",
        lead("month").over(order_window).alias("next_change"),
        F.sum("change").over(order_window).alias("balance"),
        F.max("order_date").over(order_window).alias("order_date"),
    ).filter(isnotnull("order_date") & (col("balance") > 0))

    bucket_starts = [
        month_index(date_add("order_date", age)) for age in AGE_BUCKETS.values()
    ]
    bucket_intervals = [
        struct(
            lit(bucket).alias("age_bucket"),
            greatest("month", start).alias("first"),
            (least("next_change", next_start) - 1).alias("last"),
        )
        for bucket, start, next_start in zip_longest(
            AGE_BUCKETS, bucket_starts, bucket_starts[1:], fillvalue=lit(None)
        )
    ]
    interval_totals = (
        balances.select("balance", inline(array(*bucket_intervals)))
        .groupBy("age_bucket", "first", "last")
        .agg(count("*").alias("orders"), F.sum("balance").alias("balance"))
        .withColumn("last", least("last", orders.agg(F.max("month")).scalar()))
        .filter(col("first") <= col("last"))
    )
    return (
        interval_totals.withColumn("month", explode(sequence("first", "last")))
        .groupBy(last_day(month_from_index("month")).alias("month_end"), "age_bucket")
        .agg(
            F.sum("orders").alias("open_orders"),
            sum_money("balance").alias("open_amount"),
        )
    )
