"""Customer reports on identity, lifetime value and retention.

Orders are first aggregated per customer and day or month. This bounds the size of each customer's
window partition, even for resellers with very many orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    lower,
    sequence,
    trim,
    when,
)

from cartlake.functions.dates import month_from_index, month_index, month_start
from cartlake.functions.money import to_cents, from_cents
from cartlake.operators.calendars import explode_date_range
from cartlake.operators.components import connected_components
from cartlake.operators.dedup import dedup_by_key
from cartlake.operators.joins import skew_join
from cartlake.operators.ordered import exact_percentiles
from cartlake.reports.grains import (
    filter_dated_orders,
    filter_known_ids,
    payments_per_order,
    with_category,
)
from cartlake.sources.scratch import materialize


def lifetime_value(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return each customer's order count, spend, amount paid, longest gap between orders and top category.

    Customers without orders get zero totals. Undated orders count toward totals but not date metrics.
    The top category has the highest spend, ignoring unmatched products; ties are broken alphabetically.
    """
    orders = filter_known_ids(orders, "customer_id")
    daily_totals = (
        orders.join(payments_per_order(payments), "order_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            count("*").alias("orders"),
            F.sum(to_cents("total_amount")).alias("ordered"),
            F.sum("paid_cents").alias("paid"),
        )
    )
    gap_days = datediff(
        "order_date",
        lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")),
    )
    activity = (
        daily_totals.withColumn("pause", gap_days)
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("ordered").alias("order_amount"),
            F.sum("paid").alias("paid_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("pause").alias("longest_gap_days"),
        )
    )
    lines = with_category(
        items.select("order_id", "product_id", "item_total"), products, "inner"
    )
    category_spend = (
        skew_join(lines, orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", col("category").alias("top_category"))
        .agg((-F.sum(to_cents("item_total"))).alias("least_first"))
    )
    top_categories = dedup_by_key(
        category_spend.select("customer_id", "least_first", "top_category"),
        "customer_id",
    )
    return (
        filter_known_ids(customers, "customer_id")
        .select("customer_id", "full_name")
        .join(activity, "customer_id", "left")
        .join(top_categories.drop("least_first"), "customer_id", "left")
        .fillna(0, ["order_count", "order_amount", "paid_amount"])
        .withColumns(
            {name: from_cents(name) for name in ("order_amount", "paid_amount")}
        )
    )


def rfm_measures(orders: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Return each buyer's days since the last order, order count and spend, as of ``as_of_date``."""
    return (
        filter_known_ids(orders, "customer_id")
        .filter(col("order_date") <= as_of_date)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of_date), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            from_cents(F.sum(to_cents("total_amount"))).alias("monetary"),
        )
    )


def rfm_scores(orders: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Score each of the :func:`rfm_measures` by quintile: 1, plus 1 per full 20% of buyers strictly worse.

    At least 20% of buyers are worse exactly when a value beats the 20th percentile, and so on. Using
    four exact percentiles per measure therefore avoids a global ranking of buyers.
    """
    buyers = materialize(rfm_measures(orders, as_of_date))
    measures = {
        "r_score": -col("recency_days").cast("long"),
        "f_score": col("frequency"),
        "m_score": (col("monetary") * 100).cast("long"),
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "score", "merit"
    )
    quintiles = exact_percentiles(unpivoted, ["score"], "merit", [20, 40, 60, 80]).drop(
        "row_count"
    )
    thresholds_by_score = {
        score: thresholds for score, *thresholds in quintiles.collect()
    }
    return buyers.withColumns(
        {
            score: sum(
                (
                    (measure > threshold).cast("int")
                    for threshold in thresholds_by_score.get(score, ())
                ),
                lit(1),
            )
            for score, measure in measures.items()
        }
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by the month of the first order.

    Every cohort has a row for each month up to the last month with any order, so inactive months
    show as zeros. Guest and undated orders are excluded.
    """
    buyer_months = (
        filter_known_ids(filter_dated_orders(orders), "customer_id")
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum(to_cents("total_amount")).alias("cents"))
    )
    activity = materialize(
        buyer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    cohorts = activity.filter(col("month") == col("cohort")).select(
        "cohort",
        col("active_customers").alias("cohort_size"),
        activity.agg(F.max("month")).scalar().alias("last"),
    )
    return (
        cohorts.withColumn("month", explode(sequence("cohort", "last")))
        .join(activity, ["cohort", "month"], "left")
        .fillna(0)
        .select(
            month_from_index("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            from_cents("cents").alias("order_amount"),
            from_cents(
                F.sum("cents").over(Window.partitionBy("cohort").orderBy("month"))
            ).alias("cumulative_amount"),
        )
    )


def rolling_active(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """For every day, return the exact distinct buyer count over each trailing window in ``window_days``.

    Each order date counts only until the buyer's next one. A buyer is therefore counted once per
    day, by their latest order, and the distinct counts reduce to sums.
    """
    buyer_days = (
        filter_known_ids(filter_dated_orders(orders), "customer_id")
        .select("customer_id", col("order_date").alias("day"))
        .distinct()
    )
    days_to_next_order = datediff(
        lead("day").over(Window.partitionBy("customer_id").orderBy("day")), "day"
    )
    interval_counts = (
        buyer_days.withColumn("days", least(days_to_next_order, lit(max(window_days))))
        .groupBy("day", "days")
        .count()
    )
    interval_counts = materialize(interval_counts)
    age = col("age")
    active_counts = (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            *[
                F.sum(when(age < days, col("count"))).alias(f"active_{days}d")
                for days in window_days
            ]
        )
    )
    return (
        explode_date_range(interval_counts, "day")
        .join(active_counts, "day", "left")
        .fillna(0)
        .withColumnRenamed("day", "activity_date")
    )


def signup_conversion(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, window_days: int = 90
) -> DataFrame:
    """Per signup month, count customers who order, pay and reorder within ``window_days`` of signing up.

    Each funnel stage is a subset of the previous one: a payment counts if it is positive and no earlier
    than its order, and a repeat order counts if it is dated after the first such payment.
    """
    signups = (
        filter_known_ids(customers, "customer_id")
        .filter(isnotnull("join_date"))
        .select("customer_id", "join_date")
    )
    window_end = date_add("join_date", window_days)
    orders_in_window = skew_join(
        orders.select("order_id", "customer_id", "order_date"), signups, "customer_id"
    ).filter(col("order_date").between(col("join_date"), window_end))
    payment_dates = (
        payments.filter(col("payment_amount") > 0)
        .select("order_id", "payment_date")
        .distinct()
    )
    payment_date = col("payment_date")
    funnel = (
        orders_in_window.join(payment_dates, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.min(
                when(payment_date.between(col("order_date"), window_end), payment_date)
            ).alias("first_payment"),
        )
    )
    return (
        signups.join(funnel, "customer_id", "left")
        .groupBy(month_start("join_date").alias("join_month"))
        .agg(
            count("*").alias("joined"),
            count("first_order").alias("ordered"),
            count("first_payment").alias("paid"),
            count_if(col("last_order") > col("first_payment")).alias("reordered"),
            avg(datediff("first_order", "join_date")).alias("avg_days_to_order"),
        )
    )


def identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster the customer ids that have ever shared an email address, directly or transitively.

    Each id is linked to the smallest id with the same address, so even an address shared by
    millions of ids needs only one edge per id.
    """
    customers = raw_customers.filter(isnotnull("customer_id"))
    customer_emails = (
        customers.filter(col("email").contains("@"))
        .select(lower(trim("email")), "customer_id")
        .toDF("address", "a")
    )
    edges = skew_join(
        customer_emails,
        customer_emails.groupBy("address").agg(F.min("a").alias("b")),
        "address",
    )
    members = materialize(
        connected_components(
            customers.select(col("customer_id").alias("node")).distinct(), edges
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return (
        skew_join(members, clusters, "component")
        .drop("component")
        .withColumnRenamed("node", "customer_id")
    )
