"""Deterministic deduplication by key, independent of input order and partitioning.

Deduplication is implemented as an aggregation, so each task partially aggregates before the
shuffle and emits only one row per key, even for heavily skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, StructType

from cartlake.operators.checks import find_duplicate_values
from cartlake.operators.joins import is_broadcastable
from cartlake.operators.keys import build_bloom_filter


def dedup_by_key(rows: DataFrame, *keys: str, newest: str | None = None) -> DataFrame:
    """Deduplicate ``rows``, keeping one complete row per key.

    Keeps the row with the latest date or timestamp in the ``newest`` column. Ties are broken by the
    remaining columns in schema order, ascending. Nulls always sort last.
    """
    deduped_df = rows.groupBy(*keys).agg(
        expr(f"{_build_dedup_sql(rows.schema, keys, newest)} AS _survivor")
    )
    return deduped_df.selectExpr(
        *[
            f"`{name}`" if name in keys else f"_survivor.`{name}`"
            for name in rows.columns
        ]
    )


def dedup_stored(
    rows: DataFrame, key: str, *also_per: str, newest: str | None = None
) -> DataFrame:
    """Like :func:`dedup_by_key`, but optimised for stored rows whose ``key`` is non-null and mostly unique.

    For a large table, keys are counted first to build a Bloom filter of duplicates. Only possible
    duplicates are shuffled; rows known to be unique skip the shuffle.
    """
    bloom_filter = (
        None
        if is_broadcastable(rows) or rows.schema[key].nullable
        else build_bloom_filter(find_duplicate_values(rows, key))
    )
    if bloom_filter is None:
        return dedup_by_key(rows, key, *also_per, newest=newest)
    return bloom_filter.rejected(rows).union(
        dedup_by_key(bloom_filter.passed(rows), key, *also_per, newest=newest)
    )


def dedup_aggregates(
    schema: StructType, *keys: str, newest: str | None = None
) -> list[Column]:
    """Return one aggregate expression per non-key column, selecting the same row as :func:`dedup_by_key`."""
    dedup_sql = _build_dedup_sql(schema, keys, newest)
    return [
        expr(f"{dedup_sql}.`{name}` AS `{name}`")
        for name in schema.names
        if name not in keys
    ]


def _build_dedup_sql(
    schema: StructType, keys: tuple[str, ...], newest: str | None
) -> str:
    """Build a ``min(struct(...))`` expression that orders by recency, then by non-key columns with nulls last."""
    sort_exprs = []
    if newest is not None:
        epoch_function = (
            "unix_date" if schema[newest].dataType == DateType() else "unix_micros"
        )
        sort_exprs.append(f"coalesce(-{epoch_function}(`{newest}`), {2**63 - 1})")
    for field in schema:
        if field.name not in keys:
            if field.nullable and field.name != newest:
                sort_exprs.append(f"`{field.name}` IS NULL")
            sort_exprs.append(f"`{field.name}`")
    return f"min(struct({', '.join(sort_exprs)}))"
