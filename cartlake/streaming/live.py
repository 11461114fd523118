"""Streaming job definitions for a landing directory and a warehouse.

``warehouse`` and ``bronze`` write to the warehouse layers. Every other job stores its tables and
checkpoints in ``live/<job>``, so jobs can be started and stopped independently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartlake.config import DEFAULT_CONFIG, Config, TableKind
from cartlake.shop import DIMENSIONS, FACTS, Shop
from cartlake.sources.csv_drops import stream_drops
from cartlake.streaming import layers, payments, revenue
from cartlake.streaming.warehouse import maintain_warehouse


@dataclass(frozen=True)
class StreamSources:
    """Input sources for the streaming jobs."""

    spark: SparkSession
    landing: str
    warehouse: str
    config: Config = DEFAULT_CONFIG

    def stream(self, name: str) -> DataFrame:
        """Stream a fact table's rows, including ``drop_date``, from the landing directory."""
        spec = self.config.bronze(TableKind.FACT)[name]
        return stream_drops(self.spark, self.landing, spec).drop("source_file")

    def dimension(self, name: str) -> DataFrame:
        """Read a snapshot of a silver dimension at job start; restart the job to pick up a newer version."""
        return Shop(self.spark, self.warehouse).stored("silver", name)


def _build_warehouse_writers(
    feeds: StreamSources, _output: str
) -> list[DataStreamWriter]:
    return [
        maintain_warehouse(feeds.spark, feeds.landing, feeds.warehouse, feeds.config)
    ]


def _build_bronze_writers(feeds: StreamSources, _output: str) -> list[DataStreamWriter]:
    bronze_dir = f"{feeds.warehouse}/bronze"
    specs = feeds.config.bronze(TableKind.FACT).values()
    return [
        layers.append_to_bronze(feeds.spark, feeds.landing, bronze_dir, spec)
        for spec in specs
    ]


def _build_silver_orders_writers(
    feeds: StreamSources, output: str
) -> list[DataStreamWriter]:
    return [layers.track_orders(feeds.stream("orders"), output, feeds.config)]


def _build_fact_orders_writers(
    feeds: StreamSources, output: str
) -> list[DataStreamWriter]:
    facts = {name: feeds.stream(name) for name in FACTS}
    dimensions = {name: feeds.dimension(name) for name in DIMENSIONS}
    return [layers.maintain_fact_orders(facts, dimensions, output, feeds.config)]


def _build_daily_revenue_writers(
    feeds: StreamSources, output: str
) -> list[DataStreamWriter]:
    return [revenue.maintain_daily_totals(feeds.stream("orders"), output, feeds.config)]


def _build_category_revenue_writers(
    feeds: StreamSources, output: str
) -> list[DataStreamWriter]:
    return [
        revenue.maintain_window_totals(
            feeds.stream("order_items"), feeds.dimension("products"), output
        )
    ]


def _build_payment_matches_writers(
    feeds: StreamSources, output: str
) -> list[DataStreamWriter]:
    return [
        payments.match_payments(
            feeds.stream("orders"), feeds.stream("payments"), output
        )
    ]


def _build_unpaid_alerts_writers(
    feeds: StreamSources, output: str
) -> list[DataStreamWriter]:
    return [
        payments.raise_unpaid_alerts(
            feeds.stream("orders"), feeds.stream("payments"), output
        )
    ]


def _build_payment_quarantine_writers(
    feeds: StreamSources, output: str
) -> list[DataStreamWriter]:
    return [payments.route_payments(feeds.stream("payments"), output)]


JOBS: dict[str, Callable[[StreamSources, str], list[DataStreamWriter]]] = {
    "warehouse": _build_warehouse_writers,
    "bronze": _build_bronze_writers,
    "silver_orders": _build_silver_orders_writers,
    "fact_orders": _build_fact_orders_writers,
    "daily_revenue": _build_daily_revenue_writers,
    "category_revenue": _build_category_revenue_writers,
    "payment_matches": _build_payment_matches_writers,
    "unpaid_alerts": _build_unpaid_alerts_writers,
    "payment_quarantine": _build_payment_quarantine_writers,
}


def build_stream_writers(job_name: str, feeds: StreamSources) -> list[DataStreamWriter]:
    """Build the stream writers for one of the :data:`JOBS`. The caller sets a trigger and starts them."""
    return JOBS[job_name](feeds, f"{feeds.warehouse}/live/{job_name}")
