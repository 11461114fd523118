"""Validate fact tables and quarantine invalid rows.

The rules run on raw rows, because cleaning replaces the nulls that they test for. A rule that
evaluates to null, as for a null amount, lets the row pass, so every row is either clean or dirty.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from cartlake.operators.cleaning import select_columns
from cartlake.operators.joins import anti_join, semi_join, lookup
from cartlake.operators.keys import KeySet
from cartlake.session import map_concurrently
from cartlake.sources.scratch import materialize, materialize_with_count
from cartlake.sources.tables import Table

# Predicates that flag a row as dirty, by table and reason. The first matching reason is reported.
RULES = {
    "orders": {
        "missing_customer": "customer_id IS NULL",
        "negative_total": "total_amount < 0",
    },
    "order_items": {"non_positive_quantity": "quantity <= 0"},
    "payments": {"non_positive_amount": "payment_amount <= 0"},
}
ORPHAN_REASON = "no_valid_order"


def quarantine_reason(table_name: str) -> Column:
    """Return the name of the first rule that a row violates, or null if the row is clean."""
    return coalesce(
        *[
            when(expr(predicate), reason)
            for reason, predicate in RULES[table_name].items()
        ]
    )


def split(df: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into clean and dirty rows without modifying them."""
    is_dirty = reduce(or_, map(expr, RULES[table_name].values()))
    return df.filter(~is_dirty.eqNullSafe(True)), df.filter(is_dirty)


def write_clean_and_dirty(
    df: DataFrame, table_name: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``clean/<table_name>`` and ``dirty/<table_name>`` (with a ``reason``), then read both back."""
    clean_df, dirty_df = split(df, table_name)
    outputs = {
        "clean": clean_df,
        "dirty": dirty_df.withColumn("reason", quarantine_reason(table_name)),
    }
    clean_df, dirty_df = map_concurrently(
        df.sparkSession,
        lambda status: _write_and_read_back(
            outputs[status], f"{output_path}/{status}/{table_name}"
        ),
        outputs,
    )
    return clean_df, dirty_df


def filter_by_valid_parent(child_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the items or payments whose order has at least one clean version."""
    return semi_join(child_df, split(orders, "orders")[0], "order_id")


def validate(
    df: DataFrame, table_name: str, orders: DataFrame, output_path: str
) -> DataFrame:
    """Quarantine dirty rows and rows with no clean parent in ``orders``, recording the ``reason``.

    Valid rows are returned unchanged.
    """
    if table_name == "orders":
        checked_df = df.withColumn("reason", quarantine_reason(table_name))
    else:
        unmatched_keys = anti_join(
            df.select("order_id").distinct(), split(orders, "orders")[0], "order_id"
        )
        orphan_keys = KeySet.counted(*materialize_with_count(unmatched_keys))
        orphan_flags = orphan_keys.rows.withColumn("_orphan", lit(True))
        reason = coalesce(
            quarantine_reason(table_name),
            when(col("_orphan") | isnull("order_id"), ORPHAN_REASON),
        )
        # Orphan keys are usually few enough to broadcast, which avoids shuffling and materializing the rows.
        if orphan_keys.is_broadcast:
            flagged_df = select_columns(
                df.join(orphan_flags, "order_id", "left"), *df.columns, "_orphan"
            )
        else:
            flagged_df = materialize(lookup(df, orphan_flags, "order_id"))
        checked_df = flagged_df.withColumn("reason", reason).drop("_orphan")
    _write_and_read_back(
        checked_df.filter(isnotnull("reason")), f"{output_path}/{table_name}"
    )
    return checked_df.filter(isnull("reason")).drop("reason")


def validate_facts(
    spark: SparkSession, facts: Mapping[str, DataFrame], output_path: str
) -> dict[str, DataFrame]:
    """Run :func:`validate` on all fact tables concurrently."""
    valid_dfs = map_concurrently(
        spark,
        lambda name: validate(facts[name], name, facts["orders"], output_path),
        facts,
    )
    return dict(zip(facts, valid_dfs))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back. Empty input truncates an existing table but does not create one."""
    table = Table(df.sparkSession, path)
    if table.exists or not df.isEmpty():
        table.replace(df)
    return table.read_or_empty(df.schema)
