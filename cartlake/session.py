"""SparkSession setup, task sizing and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Loads and streams rerun the same plans, so keep generated code cached, including across streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8

TASK_BYTES = "spark.cartlake.taskBytes"
DEFAULT_TASK_BYTES = 16 << 20

_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Approximate ratio of a row's shuffle size to its size in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4
_task_sizing_lock = Lock()


def start_session(
    app_name: str = "cartlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings, leaving master and resources to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    This lets jobs on small tables use executors left idle by the last tasks of a large job. All
    actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def tune_task_size(df: DataFrame) -> DataFrame:
    """Size the session's tasks to sort and aggregate the stored table ``df`` in memory, and return ``df``.

    A row of ids and amounts takes ten bytes in Parquet and over a hundred in a sort, so Spark's default
    sizes cause spills. For a table larger than ``spark.cartlake.taskBytes``, scan and shuffle-read
    partitions are reduced to that size, and the shuffle partition count scales with the table. The settings
    remain on the session because evaluation is lazy. Settings that are already finer-grained are unchanged.
    """
    spark = df.sparkSession
    table_bytes = estimated_bytes(df)
    limit = int(spark.conf.get(TASK_BYTES, str(DEFAULT_TASK_BYTES)))
    if 0 < limit < table_bytes:
        with _task_sizing_lock:
            for key in _TASK_SIZE_CONFIG_KEYS:
                if (
                    spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                        spark.conf.get(key)
                    )
                    > limit
                ):
                    spark.conf.set(key, str(limit))
            num_partitions = table_bytes * _SHUFFLE_EXPANSION_FACTOR // limit
            if num_partitions > int(
                spark.conf.get(_INITIAL_PARTITIONS, None) or shuffle_partitions(spark)
            ):
                spark.conf.set(_INITIAL_PARTITIONS, str(num_partitions))
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is the total file size for a stored table."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
