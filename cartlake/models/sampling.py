"""Deterministic sampling of complete orders for development and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

from cartlake.operators.joins import semi_join
from cartlake.session import map_concurrently
from cartlake.sources.tables import Table

_HASH_BUCKETS = 2**32


def sample_orders(
    facts: Mapping[str, DataFrame], rate: float, seed: int
) -> dict[str, DataFrame]:
    """Sample a fraction ``rate`` of the order ids in ``facts["orders"]`` and return all their rows unchanged.

    Sampling uses a hash of the seed and the id, so an order stays in the sample as new batches arrive,
    a smaller sample is a subset of a larger one, and child tables are filtered before the join.
    """
    if not 0 <= rate <= 1:
        raise ValueError("rate must lie between 0 and 1")
    bucket = pmod(xxhash64(lit(seed).cast("long"), "order_id"), _HASH_BUCKETS)
    sampled = {
        name: df.filter(isnotnull("order_id") & (bucket < rate * _HASH_BUCKETS))
        for name, df in facts.items()
    }
    orders = sampled.pop("orders")
    return {"orders": orders} | {
        name: semi_join(df, orders, "order_id") for name, df in sampled.items()
    }


def store_sample(
    spark: SparkSession,
    facts: Mapping[str, DataFrame],
    output_dir: str,
    rate: float,
    seed: int,
) -> dict[str, DataFrame]:
    """Write the results of :func:`sample_orders` as tables under ``output_dir`` and return them."""
    sample = sample_orders(facts, rate, seed)

    def write_table(name: str) -> DataFrame:
        table = Table(spark, f"{output_dir}/{name}")
        table.replace(sample[name])
        return table.read()

    return dict(zip(sample, map_concurrently(spark, write_table, sample)))
