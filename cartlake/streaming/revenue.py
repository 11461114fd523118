"""Incremental revenue aggregates. Each micro-batch applies only its deltas; history is never recomputed.

The totals are committed before the row-level state table. If the job stops between the two commits,
the replayed batch skips the totals and updates only the state table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.config import DEFAULT_CONFIG, Config, TableKind
from cartlake.functions.money import to_cents, line_total, sum_money
from cartlake.operators.cleaning import UNKNOWN_ID
from cartlake.operators.dedup import dedup_by_key
from cartlake.operators.keys import KeySet
from cartlake.plans.upserts import silver_upsert, upserted_table
from cartlake.reports.grains import with_category
from cartlake.sources.tables import DatedTable, Table
from cartlake.streaming.batches import add_to_totals, for_each_batch

DAILY_SCHEMA = (
    "order_date date, order_count long, guest_orders long, order_amount decimal(18,2)"
)
WINDOW_SCHEMA = "window_start date, category string, item_count long, units long, revenue decimal(18,2)"


def daily_totals_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the output table of :func:`maintain_daily_totals`."""
    return Table(spark, f"{output_dir}/daily_revenue")


def maintain_daily_totals(
    orders_df: DataFrame, output_dir: str, config: Config = DEFAULT_CONFIG
) -> DataStreamWriter:
    """Maintain daily order counts and amounts, retracting an order's previous values when it is updated."""
    spec = config.silver(TableKind.FACT)["orders"]

    def build_signed_row(version_col: str, sign: int) -> Column:
        return struct(lit(sign).alias("sign"), f"{version_col}.*")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, sign = batch_df.sparkSession, col("sign")
        upsert = silver_upsert(
            upserted_table(spark, f"{output_dir}/orders"), spec, batch_df
        )
        deltas_df = (
            upsert.changes.select(
                inline(
                    array(build_signed_row("before", -1), build_signed_row("after", 1))
                )
            )
            .filter(isnotnull("order_date"))
            .groupBy("order_date")
            .agg(
                F.sum(sign).alias("order_count"),
                F.sum(when(col("customer_id") == UNKNOWN_ID, sign).otherwise(0)).alias(
                    "guest_orders"
                ),
                sum_money(sign * to_cents("total_amount")).alias("order_amount"),
            )
        )
        add_to_totals(
            daily_totals_table(spark, output_dir),
            deltas_df,
            ["order_date"],
            "order_count",
            batch_id,
        )
        upsert.apply()

    return for_each_batch(orders_df, output_dir, process_batch)


def window_totals_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the output table of :func:`maintain_window_totals`."""
    return Table(spark, f"{output_dir}/category_revenue")


def maintain_window_totals(
    items_df: DataFrame, products_df: DataFrame, output_dir: str, window_weeks: int = 4
) -> DataStreamWriter:
    """Maintain revenue per category over sliding windows of ``window_weeks`` weeks that start every Monday.

    Items are deduplicated by keeping the first version received, so drops must arrive complete and in order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state_table = DatedTable(spark, f"{output_dir}/counted_items", "drop_date")
        incoming_df = batch_df.filter(isnotnull("order_item_id")).fillna(0)
        candidates_df = incoming_df.select(
            "order_item_id", "drop_date", "product_id", "quantity", "price"
        )
        new_items_df = dedup_by_key(
            candidates_df, "order_item_id"
        )  # Column order makes this keep the earliest drop.
        if state_table.exists:
            existing_keys_df = (
                KeySet.of(incoming_df, "order_item_id")
                .find(state_table.read())
                .select("order_item_id")
            )
            new_items_df = new_items_df.join(
                existing_keys_df, "order_item_id", "left_anti"
            )
        staged = state_table.stage(new_items_df)
        weekly_df = (
            with_category(state_table.read_staged(staged), products_df)
            .groupBy(trunc("drop_date", "week").alias("week"), "category")
            .agg(
                count("*").alias("item_count"),
                F.sum("quantity").alias("units"),
                sum_money(to_cents(line_total(col("quantity"), col("price")))).alias(
                    "revenue"
                ),
            )
        )
        window_starts = array(
            *[date_sub("week", 7 * week_offset) for week_offset in range(window_weeks)]
        )
        deltas_df = weekly_df.select(
            explode(window_starts).alias("window_start"), *weekly_df.columns[1:]
        )
        add_to_totals(
            window_totals_table(spark, output_dir),
            deltas_df,
            ["window_start", "category"],
            "item_count",
            batch_id,
        )
        state_table.publish(staged)

    return for_each_batch(items_df, output_dir, process_batch)
