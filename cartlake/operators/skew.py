"""Skew detection: find hot groups that are too large for a single task.

Sampling only affects how work is distributed across tasks, never the results. Any group that the
sample misses is still processed exactly by the default path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

HOT_GROUP_ROWS = "spark.cartlake.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Caps the broadcast size. Any group beyond this limit holds at most 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 10_000
_HOT_GROUP_SAMPLE_HITS = 50


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))


def find_hot_groups(df: DataFrame, key: str) -> DataFrame | None:
    """Sample ``df`` for skewed values of ``key``. Return them with a broadcast hint, or None if there are none."""
    threshold = get_hot_group_threshold(df.sparkSession)
    fraction = min(1.0, _HOT_GROUP_SAMPLE_HITS / threshold)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return broadcast_largest(
        sample_counts.filter(col("count") > threshold * fraction), "count"
    )


def broadcast_largest(groups: DataFrame, size: str) -> DataFrame | None:
    """Eagerly collect the top ``MAX_HOT_GROUPS`` rows by the ``size`` column, dropping that column.

    Return the rows with a broadcast hint, or None if ``groups`` is empty.
    """
    top_groups = groups.orderBy(desc(size)).limit(MAX_HOT_GROUPS).drop(size).toArrow()
    return (
        broadcast(groups.sparkSession.createDataFrame(top_groups))
        if top_groups.num_rows
        else None
    )
