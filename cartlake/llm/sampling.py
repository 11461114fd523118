"""Bounded-size sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows with the lowest hashes of ``keys``.

    A plain limit would collect ``max_rows`` rows from every partition. Filtering out rows that are very
    unlikely to be among the lowest before the shuffle moves only about ``2 * max_rows`` rows in total.
    """
    key_hash = xxhash64(*keys)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )
