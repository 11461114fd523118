"""Streaming payment jobs: data quality routing, order matching and unpaid order alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.money import to_cents, sum_money
from cartlake.operators.joins import skew_join, union_by_name
from cartlake.operators.keys import KeySet
from cartlake.operators.merge import Upsert, restate
from cartlake.quality import quarantine
from cartlake.session import map_concurrently, run_concurrently
from cartlake.sources.tables import DatedTable, StagedWrite, Table
from cartlake.streaming.batches import (
    batch_note,
    for_each_batch,
    interleave,
    lacks_batch,
)

ROUTES = ("clean", "dirty")
MATCH_SCHEMA = "order_id long, order_drop date, payment_id long, payment_drop date, payment_amount double, wait_days int"
ALERT_SCHEMA = "order_id long, first_drop date, deadline date"
_EVENT_TIME_COLUMNS = ("orders_clock", "payments_clock")
_SENTINEL_DATE = "1900-01-01"


def routed_payments_table(
    spark: SparkSession, output_dir: str, route: str
) -> DatedTable:
    """Return the output table of :func:`route_payments` for one of the :data:`ROUTES`."""
    return DatedTable(spark, f"{output_dir}/{route}/payments", "drop_date")


def route_payments(payments_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Deduplicate payment rows and append them, unchanged, to the clean or dirty table.

    Duplicates share a drop date, so only the batch's date partitions are checked for existing rows.
    This also makes batch replays idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        routed_dfs = dict(zip(ROUTES, quarantine.split(batch_df, "payments")))

        def append_new_rows(route: str) -> None:
            table = routed_payments_table(batch_df.sparkSession, output_dir, route)
            table.append(
                routed_dfs[route]
                .distinct()
                .subtract(
                    table.read_or_empty(batch_df.schema, table.partitions_of(batch_df))
                )
            )

        map_concurrently(batch_df.sparkSession, append_new_rows, ROUTES)

    return for_each_batch(payments_df, output_dir, process_batch)


def daily_quality(clean_df: DataFrame, dirty_df: DataFrame) -> DataFrame:
    """Compute clean and dirty row counts and amounts, and the dirty row ratio, per drop date."""
    combined_df = union_by_name(
        [
            clean_df.withColumn("side", lit("clean")),
            dirty_df.withColumn("side", lit("dirty")),
        ]
    )
    predicates = {route: col("side") == route for route in ROUTES}
    return combined_df.groupBy("drop_date").agg(
        *[count_if(predicates[route]).alias(f"{route}_rows") for route in ROUTES],
        *[
            sum_money(when(predicates[route], to_cents("payment_amount"))).alias(
                f"{route}_amount"
            )
            for route in ROUTES
        ],
        (count_if(predicates["dirty"]) / count("*")).alias("dirty_share"),
    )


def payment_matches_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the output table of :func:`match_payments`."""
    return Table(spark, f"{output_dir}/matches")


def match_payments(
    orders_df: DataFrame,
    payments_df: DataFrame,
    output_dir: str,
    days_before: int = 7,
    days_after: int = 30,
) -> DataStreamWriter:
    """Join order and payment events on ``order_id`` within a drop date interval and append the matches.

    Events are stored in state tables partitioned by drop date and never expire, so late data still matches.
    Each batch joins its new events with the stored events in the relevant date range. An order has at
    most one event per date, and the skew join handles orders with very many payments.
    """
    wait_days = datediff("payment_drop", "order_drop").alias("wait_days")
    max_gap = dt.timedelta(max(days_before, days_after))
    streams = {
        "orders": orders_df.dropna(subset="order_id").select("order_id", "drop_date"),
        "payments": payments_df.dropna(subset=["order_id", "payment_id"]).select(
            "order_id", "payment_id", "payment_amount", "drop_date"
        ),
    }

    def interval_join(
        order_events_df: DataFrame, payment_events_df: DataFrame
    ) -> DataFrame:
        payment_events_df = payment_events_df.withColumnRenamed(
            "drop_date", "payment_drop"
        )
        joined_df = skew_join(
            payment_events_df,
            order_events_df.withColumnRenamed("drop_date", "order_drop"),
            "order_id",
        )
        in_range_df = joined_df.filter(wait_days.between(-days_before, days_after))
        return in_range_df.select(
            "order_id",
            "order_drop",
            "payment_id",
            "payment_drop",
            "payment_amount",
            wait_days,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        drop_date = coalesce("orders.drop_date", "payments.drop_date")
        batch_dates = [
            row[0]
            for row in batch_df.filter(drop_date.isNotNull())
            .select(drop_date)
            .distinct()
            .collect()
        ]
        state_tables = {
            name: DatedTable(spark, f"{output_dir}/{name}", "drop_date")
            for name in streams
        }

        def stage_new_events(name: str) -> tuple[DataFrame, StagedWrite]:
            table = state_tables[name]
            incoming_df = batch_df.select(f"{name}.*").dropna(subset="drop_date")
            partitions = {
                label
                for drop_date in batch_dates
                for label in table.between(*_clamped_date_range(drop_date, max_gap))
            }
            existing_df = table.read_or_empty(incoming_df.schema, partitions)
            return existing_df, table.stage(
                incoming_df.distinct().subtract(existing_df)
            )

        (existing_orders_df, staged_orders), (existing_payments_df, staged_payments) = (
            map_concurrently(spark, stage_new_events, streams)
        )
        new_orders_df = state_tables["orders"].read_staged(staged_orders)
        new_payments_df = state_tables["payments"].read_staged(staged_payments)
        # Commit the matches first: until the state is committed, a replayed batch sees the same events as new.
        if lacks_batch(
            matches_table := payment_matches_table(spark, output_dir), batch_id
        ):
            matches_df = interval_join(new_orders_df, existing_payments_df).union(
                interval_join(existing_orders_df.union(new_orders_df), new_payments_df)
            )
            matches_table.append(matches_df, batch_note(batch_id))
        state_tables["orders"].publish(staged_orders)
        state_tables["payments"].publish(staged_payments)

    return for_each_batch(interleave(streams), output_dir, process_batch)


def unpaid_alerts_table(spark: SparkSession, output_dir: str) -> DatedTable:
    """Return the output table of :func:`raise_unpaid_alerts`."""
    return DatedTable(spark, f"{output_dir}/unpaid_alerts", "first_drop")


def raise_unpaid_alerts(
    orders_df: DataFrame, payments_df: DataFrame, output_dir: str, grace_days: int = 30
) -> DataStreamWriter:
    """Emit one alert for each order with no positive payment within ``grace_days`` of its first drop.

    Each stream has its own watermark, its latest drop date. An order is evaluated once the payments watermark
    passes its deadline, or immediately if it arrives later, so either stream may run ahead. An alert
    changes only if an out-of-order drop invalidates it. See also :func:`finalize_alerts`.
    """
    drop_date = col("drop_date")
    first_paid = when(col("payment_amount") > 0, drop_date).alias("first_paid")
    events_df = union_by_name(
        [
            orders_df.select("order_id", drop_date.alias("first_drop")),
            payments_df.select("order_id", first_paid, drop_date.alias("paid")),
        ]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        min_date_aggs = [
            F.min(name).alias(name) for name in ("first_drop", "first_paid")
        ]
        upsert = Upsert(
            _ledger_table(spark, output_dir),
            batch_df.dropna(subset="order_id").drop("paid"),
            "order_id",
            min_date_aggs,
        )
        _, max_dates = run_concurrently(
            spark, upsert.apply, batch_df.agg(F.max("first_drop"), F.max("paid")).first
        )
        alerts = unpaid_alerts_table(spark, output_dir)
        watermarks = {
            name: max(
                alerts.notes.get(name, _SENTINEL_DATE), str(max_date or _SENTINEL_DATE)
            )
            for name, max_date in zip(_EVENT_TIME_COLUMNS, max_dates)
        }
        _update_alerts(
            alerts,
            _ledger_table(spark, output_dir),
            watermarks,
            grace_days,
            upsert.changes.select("order_id", "after.*"),
        )

    return for_each_batch(events_df, output_dir, process_batch)


def finalize_alerts(spark: SparkSession, output_dir: str, grace_days: int = 30) -> None:
    """Advance the payments watermark to the latest order drop date and update the alerts.

    The job must be stopped and must have processed all payments up to that date.
    """
    alerts = unpaid_alerts_table(spark, output_dir)
    if alerts.exists and alerts.notes["payments_clock"] < alerts.notes["orders_clock"]:
        _update_alerts(
            alerts,
            _ledger_table(spark, output_dir),
            dict.fromkeys(_EVENT_TIME_COLUMNS, alerts.notes["orders_clock"]),
            grace_days,
        )


def _ledger_table(spark: SparkSession, output_dir: str) -> DatedTable:
    return DatedTable(spark, f"{output_dir}/ledger", "first_drop")


def _update_alerts(
    alerts: DatedTable,
    ledger: DatedTable,
    watermarks: dict[str, str],
    grace_days: int,
    *changed_dfs: DataFrame,
) -> None:
    """Recompute alerts for changed ledger rows and for orders that become overdue as the watermark advances."""
    old_watermark, new_watermark = (
        dt.date.fromisoformat(metadata.get("payments_clock", _SENTINEL_DATE))
        for metadata in (alerts.notes, watermarks)
    )
    due_partitions = ledger.between(
        *[
            _clamped_date_range(watermark, dt.timedelta(grace_days))[0]
            for watermark in (old_watermark, new_watermark)
        ]
    )
    deadline = date_add("first_drop", grace_days).alias("deadline")
    due_df = union_by_name(
        [ledger.read(due_partitions).filter(deadline >= old_watermark), *changed_dfs]
    ).filter(deadline < new_watermark)
    unpaid_df = due_df.filter(isnull("first_paid") | (col("first_paid") > deadline))
    restate(
        alerts,
        KeySet.of(due_df, "order_id"),
        unpaid_df.select("order_id", "first_drop", deadline).distinct(),
        notes=watermarks,
    )


def _clamped_date_range(day: dt.date, margin: dt.timedelta) -> tuple[dt.date, dt.date]:
    return (
        max(day, dt.date.min + margin) - margin,
        min(day, dt.date.max - margin) + margin,
    )
