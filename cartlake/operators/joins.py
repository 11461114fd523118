"""Equi-joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField

from cartlake.operators.cleaning import select_columns
from cartlake.operators.skew import broadcast_largest, get_hot_group_threshold
from cartlake.session import estimated_bytes, shuffle_partitions
from cartlake.sources.scratch import create_local_dataframe
from cartlake.sources.tables import PARTITION_LABEL_COLUMN

_MIN_SAMPLE_HITS_PER_SIDE = 10


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting hot keys across tasks. Columns from ``left`` come first.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
    skewed partitions. However, it silently skips the split when a side is already partitioned by the
    join key, as every deduplicated table is, or when the next step groups by that key. Adding
    ``hash(key) == 0`` as an extra join key forces dedicated shuffles, which AQE can always split.
    Unlike the hash itself, this flag compresses to almost nothing.

    Inner joins handle skew on either side; other join types only handle it on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    shuffle_flag = (
        F.hash(
            *[_cast_to_common_type(left.schema[key], right.schema[key]) for key in keys]
        )
        == 0
    )
    flag_name = "_route".ljust(1 + max(map(len, [*left.columns, *right.columns])), "_")
    joined_df = left.withColumn(flag_name, shuffle_flag).join(
        right.withColumn(flag_name, shuffle_flag), [*keys, flag_name], how
    )
    right_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in right.columns if name not in keys]
    )
    return select_columns(joined_df, *left.columns, *right_columns)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def lookup(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to ``dimension`` on ``key``. Unmatched rows get null dimension columns."""
    if not is_broadcastable(dimension):
        return skew_join(df, dimension, key, "left")
    return select_columns(
        df.join(dimension, key, "left"),
        *dict.fromkeys([*df.columns, *dimension.columns]),
    )


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` with a match in ``right``. Duplicate keys in ``right`` do not multiply rows."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, including rows with null keys."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_salt_grid(
    required: DataFrame, optional: DataFrame, key: str
) -> DataFrame | None:
    """Compute the salt grid that :func:`join_children` uses for high fan-out keys, or None if there are none.

    A key with r required and o optional rows produces r * o rows, so modest inputs can produce a huge
    output that skew detection based on input size would miss. Each such key is split into ``_height``
    buckets of ``required`` by ``_width`` buckets of ``optional``, chosen to minimise row replication.
    """
    spark = required.sparkSession
    threshold = get_hot_group_threshold(spark)
    max_cells = 4 * shuffle_partitions(spark)
    # If the output exceeds the threshold, one side must exceed its square root. Size the sample to detect that.
    fraction = min(1.0, _MIN_SAMPLE_HITS_PER_SIDE / math.sqrt(threshold))
    tagged_df = union_by_name(
        [
            required.select(key, lit(1).alias("r")),
            optional.select(key, lit(1).alias("o")),
        ]
    )
    hot_keys = (
        tagged_df.sample(fraction, seed=0)
        .groupBy(key)
        .agg(
            *[
                greatest(count(side), lit(1)).cast("double").alias(side)
                for side in ("r", "o")
            ]
        )
        .withColumn("result", col("r") * col("o") / fraction**2)
        .filter(col("result") > threshold)
    )
    num_cells = least(ceil(col("result") / threshold), lit(max_cells))
    width = greatest(
        least(rint(sqrt(num_cells * col("o") / col("r"))), num_cells, "o"), lit(1)
    )
    grid_shape = [
        ceil(num_cells / width).alias("_height"),
        width.cast("long").alias("_width"),
    ]
    return broadcast_largest(hot_keys.select(key, "result", *grid_shape), "result")


def assign_tasks(
    parents: DataFrame, key: str, partition: Column, num_tasks: int
) -> DataFrame:
    """Add a ``_task`` ID in ``[0, num_tasks)`` that balances row counts and gives each task few ``partition`` values.

    Partitions are mapped to consecutive row offsets, which are split into equal ranges, so a large partition
    spans multiple tasks. The partition value is also added as a string in ``PARTITION_LABEL_COLUMN``.
    """
    labelled_df = parents.withColumn(
        PARTITION_LABEL_COLUMN, coalesce(partition.cast("string"), lit(""))
    )
    sizes = dict(sorted(labelled_df.groupBy(PARTITION_LABEL_COLUMN).count().collect()))
    *offsets, total_rows = accumulate(sizes.values(), initial=0)
    schema = f"{PARTITION_LABEL_COLUMN} string, _start long, _size long"
    ranges_df = broadcast(
        create_local_dataframe(
            parents.sparkSession, zip(sizes, offsets, sizes.values()), schema
        )
    )
    position = col("_start") + pmod(xxhash64(key), col("_size"))
    task_id = call_function("div", position * num_tasks, lit(max(total_rows, 1))).cast(
        "int"
    )
    return labelled_df.join(ranges_df, PARTITION_LABEL_COLUMN).select(
        *labelled_df.columns, task_id.alias("_task")
    )


def join_children(
    parents: DataFrame,
    required: DataFrame,
    optional: DataFrame,
    key: str,
    grid: DataFrame | None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Inner-join ``parents`` to ``required`` and left-join to ``optional`` in a single shuffle stage.

    Keys in ``grid`` (see :func:`compute_salt_grid`) are salted so that each combination of their rows
    is joined in exactly one grid cell. Cells are distributed across all shuffle partitions even for
    small inputs, because Spark would otherwise size the join by its inputs rather than its output.

    If ``num_tasks`` is set, every row must have its key's ``_task`` and ``PARTITION_LABEL_COLUMN`` from
    :func:`assign_tasks`. Rows are joined in that task, ordered by partition label and key. Additional
    cells of a salted key are assigned to subsequent tasks.
    """
    if grid is None and num_tasks is None:
        return parents.join(required, key).join(optional, key, "left")
    base_keys = [key] if num_tasks is None else [PARTITION_LABEL_COLUMN, key]
    join_keys = [
        *base_keys,
        *([] if grid is None else ["_cell"]),
        *([] if num_tasks is None else ["_task"]),
    ]
    columns = [
        *base_keys,
        *[
            name
            for name in (*parents.columns, *required.columns, *optional.columns)
            if name not in join_keys
        ],
    ]
    height, width = col("_height"), col("_width")
    last_cell = height * width - 1

    def salt_and_repartition(df: DataFrame, cells: Column, *flags: Column) -> DataFrame:
        with_grid_df = df.join(grid, key, "left").fillna({"_height": 1, "_width": 1})
        salted_df = with_grid_df.select(
            *df.columns, explode(cells).alias("_cell"), *flags
        )
        if num_tasks is None:
            return salted_df.repartition(
                shuffle_partitions(df.sparkSession), *join_keys
            )
        task_id = ((col("_task") + col("_cell")) % num_tasks).cast("int")
        return salted_df.withColumn("_task", task_id).repartitionById(
            num_tasks, "_task"
        )

    # Run the outer join first: after an inner join, Spark no longer recognises the repartitionById partitioning.
    if grid is None:
        parents, required, optional = (
            df.repartitionById(num_tasks, "_task")
            for df in (parents, required, optional)
        )
        return select_columns(
            required.join(parents.join(optional, join_keys, "left"), join_keys),
            *columns,
        )
    grid_row_start = pmod(xxhash64(*required.columns), height) * width
    grid_column = pmod(xxhash64(*optional.columns), width)
    parents = salt_and_repartition(
        parents, sequence(lit(0), last_cell), (width > 1).alias("_sliced")
    )
    required = salt_and_repartition(
        required, sequence(grid_row_start, grid_row_start + width - 1)
    )
    optional = salt_and_repartition(
        optional, sequence(grid_column, last_cell, width), lit(True).alias("_matched")
    )
    # A key only has width > 1 if it has optional rows, so an empty bucket must not produce an unmatched row.
    matched_df = parents.join(optional, join_keys, "left").filter(
        ~col("_sliced") | col("_matched")
    )
    return select_columns(required.join(matched_df, join_keys), *columns)


def _cast_to_common_type(left: StructField, right: StructField) -> Column:
    """Cast a join key to a type common to both sides, because equal values of different types hash differently."""
    if left.dataType.simpleString() == right.dataType.simpleString():
        return col(left.name)
    if isinstance(left.dataType, IntegralType) and isinstance(
        right.dataType, IntegralType
    ):
        return col(left.name).cast("long")
    raise TypeError(f"cannot join {left.simpleString()} with {right.simpleString()}")
