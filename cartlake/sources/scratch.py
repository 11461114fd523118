"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake.sources.files import FileSystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    return f"{_scope.get() or _scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in a ``with`` block on exit.

    DataFrames built in the block may depend on that data, so they must be consumed before it exits.
    Scratch data created outside any scope remains until the cluster expires it.
    """
    root = _scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _local_temp_folder()).rstrip('/')}/cartlake"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="cartlake-")


def write_with_metrics(
    rows: DataFrame,
    output_dir: str,
    *partition_by: str,
    compression: str | None = None,
    **metric_exprs: Column,
) -> dict[str, Any]:
    """Write Parquet to a new directory and return ``row_count`` and the aggregates in ``metric_exprs``.

    The metrics are observed during the write, so they need no extra pass over the data.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.expr("count(*) AS row_count"),
        *[expr.alias(name) for name, expr in metric_exprs.items()],
    )
    observed_df.write.parquet(
        output_dir, partitionBy=list(partition_by) or None, compression=compression
    )
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the metrics from :func:`write_with_metrics`."""
    scratch_dir = scratch_folder(rows.sparkSession, "step")
    metrics = write_with_metrics(rows, scratch_dir, **metric_exprs)
    return (
        rows.sparkSession.read.schema(rows.schema).load(scratch_dir, "parquet"),
        metrics,
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    rows, metrics = materialize_with_metrics(rows)
    return rows, metrics["row_count"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage and lets downstream plans prune columns and choose join strategies by actual size.
    """
    return materialize_with_metrics(rows)[0]


def materialize_parts(
    rows: DataFrame, partition_col: str, num_partitions: int
) -> list[DataFrame]:
    """Materialize one DataFrame per ``partition_col`` value in ``range(num_partitions)``, dropping that column."""
    scratch_dir = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(scratch_dir, partitionBy=partition_col)
    materialized_df = rows.sparkSession.read.schema(rows.schema).load(
        scratch_dir, "parquet"
    )
    return [
        materialized_df.where(col(partition_col) == i).drop(partition_col)
        for i in range(num_partitions)
    ]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job statuses, using Arrow to avoid Python workers."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
