"""Skew-resistant running aggregates and exact percentiles.

A window function processes each group in a single task, so it is only applied directly to non-skewed
groups. Hot groups and globally ordered tables are range-partitioned into consecutive slices. Each slice
computes its own window and combines the result with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from cartlake.operators.skew import find_hot_groups
from cartlake.sources.scratch import materialize

Order = Sequence[Column | str]
Values = Mapping[str, Column]
Aggregate = Callable[[Column], Column]
Combine = Callable[[Column, Column], Column]

_SLICE_COLUMNS = ("_group", "_slice")


def add_preceding_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """Add the sum of each value over the preceding rows in the group, or 0 for the first row.

    ``order_by`` must uniquely order the rows in a group. If ``keys`` is empty, all rows form a single group.
    """
    return add_group_sums(df, keys, order_by, before=values, overall={})


def add_group_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    before: Values,
    overall: Values,
) -> DataFrame:
    """Add preceding sums for ``before`` (see :func:`add_preceding_sums`) and group totals for ``overall``."""
    sums_df = _add_running_aggregates(
        df, keys, order_by, before, overall, F.sum, lambda a, b: coalesce(a + b, a, b)
    )
    return sums_df.fillna(dict.fromkeys([*before, *overall], 0))


def add_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """Add the maximum of each value over the preceding rows in the group, or null for the first row.

    For a struct of the ascending sort columns, this is equivalent to ``lag``.
    """
    return _add_running_aggregates(df, keys, order_by, values, {}, F.max, greatest)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, returning ``row_count`` and a ``p<percentile>`` column for each.

    Values are aggregated into a histogram before sorting. Keys and values must not be null.
    """
    histogram = materialize(df.groupBy(*keys, column).agg(count("*").alias("_equal")))
    frequency = col("_equal")
    ranked_df = add_group_sums(
        histogram,
        keys,
        [column],
        before={"_below": frequency},
        overall={"row_count": frequency},
    )
    scaled_rank = (col("_below") + frequency) * 100
    return ranked_df.groupBy(*keys, "row_count").agg(
        *[
            F.min(when(scaled_rank >= col("row_count") * p, col(column))).alias(f"p{p}")
            for p in percentiles
        ]
    )


def _add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    before: Values,
    overall: Values,
    aggregate: Aggregate,
    combine: Combine,
) -> DataFrame:
    values = {**before, **overall}

    def build_window_expr(
        name: str, value: Column, partition_by: Sequence[str], sort_columns: Order
    ) -> Column:
        frame_end = -1 if name in before else Window.unboundedFollowing
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return aggregate(value).over(window)

    def aggregate_by_group(input_df: DataFrame) -> DataFrame:
        return input_df.withColumns(
            {
                name: build_window_expr(name, value, keys, order_by)
                for name, value in values.items()
            }
        )

    def aggregate_by_slice(input_df: DataFrame) -> DataFrame:
        # Materialize to keep the range boundaries stable, even if tasks are retried after an executor is lost.
        slices = materialize(
            input_df.repartitionByRange("_group", *order_by).withColumn(
                "_slice", spark_partition_id()
            )
        )
        totals = slices.groupBy(*_SLICE_COLUMNS).agg(
            *[aggregate(value).alias(name) for name, value in values.items()]
        )
        cross_slice_exprs = {
            name: build_window_expr(name, col(name), ["_group"], ["_slice"])
            for name in values
        }
        # Safe to broadcast: slices are consecutive, so there is at most one row per partition plus one per hot group.
        cross_slice_df = broadcast(totals.withColumns(cross_slice_exprs))
        results = {
            name: combine(
                build_window_expr(name, value, _SLICE_COLUMNS, order_by), col(name)
            )
            for name, value in before.items()
        }
        return (
            slices.join(cross_slice_df, list(_SLICE_COLUMNS))
            .withColumns(results)
            .select(*df.columns, *values)
        )

    if not keys:
        return aggregate_by_slice(df.withColumn("_group", lit(0)))
    keyed_df = df.withColumn("_group", struct(*keys))
    hot_groups = find_hot_groups(keyed_df, "_group")
    if hot_groups is None:
        return aggregate_by_group(df)
    non_skewed_df = aggregate_by_group(
        keyed_df.join(hot_groups, "_group", "left_anti").select(*df.columns)
    )
    return non_skewed_df.unionByName(
        aggregate_by_slice(keyed_df.join(hot_groups, "_group", "left_semi"))
    )
