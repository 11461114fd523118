"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the job fails midway, and the job cannot
read the data it replaces. Instead, every write goes to a new directory, and a versioned JSON manifest
then lists the directories that make up the table::

    orders/_versions/0000000002.json
    orders/data-<id>/part=2023-06/part-00000.parquet

Files are never deleted, so a DataFrame read before a commit remains valid after it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.types import StructType

from cartlake.functions.dates import format_month
from cartlake.session import map_concurrently, estimated_bytes, tune_task_size
from cartlake.sources.files import FileSystem
from cartlake.sources.scratch import create_local_dataframe, write_with_metrics

CommitMetadata = Mapping[str, Any]

_PARTITION = "part"
_NO_PARTITION = "none"
BUCKETS_PER_PARTITION = 4
# Optional column with precomputed partition labels, used by writes with ``arranged=True``.
PARTITION_LABEL_COLUMN = "_partition_label"

DAY_PARTITION_BYTES = "spark.cartlake.dayPartitionBytes"
DEFAULT_DAY_PARTITION_BYTES = 256 << 20


def repartition_for_write(
    df: DataFrame, partition: Column, bucket: Column | None = None
) -> DataFrame:
    """Rebalance ``df`` so that a write partitioned by ``partition`` produces few files and evenly sized tasks.

    A load may touch only one partition, so each is spread over buckets, by default a few hashed from the
    first column. Adaptive query execution coalesces small buckets and splits large ones.
    """
    bucket = (
        pmod(F.hash(df.columns[0]), BUCKETS_PER_PARTITION) if bucket is None else bucket
    )
    bucketed_df = df.withColumns({"_target": partition, "_lane": bucket})
    return bucketed_df.hint("rebalance", "_target", "_lane").drop("_target", "_lane")


def write_table_files(df: DataFrame, output_dir: str, *partition_by: str) -> int:
    """Write Parquet with zstd compression, which pays off for long-lived data, and return the row count."""
    return write_with_metrics(df, output_dir, *partition_by, compression="zstd")[
        "row_count"
    ]


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed, with one directory per partition."""

    schema: StructType
    folders: dict[str, str]
    row_count: int


class Table:
    """A snapshot of the table at ``path``, as of this object's creation or its last commit.

    ``partition_by`` maps a row to a short, low-cardinality label, such as its month, so that updates
    rewrite only the affected partitions. ``notes`` holds small metadata values, such as the last
    applied batch, that are committed with the data. Only one writer is supported at a time:
    committing from a stale version raises ``FileExistsError``.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Column | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._partition_by = partition_by
        self._files = FileSystem(spark, path)
        self._schema: StructType | None = None
        self._folders: dict[str, list[str]] = {}
        self._row_count: int | None = None
        self._listed: dict[tuple[str, ...], DataFrame] = {}
        if latest_manifest := self._files.last_name(f"{path}/_versions/*.json"):
            self._adopt(
                json.loads(self._files.read_text(f"{path}/_versions/{latest_manifest}"))
            )

    @property
    def exists(self) -> bool:
        """Whether any version, even an empty one, has been committed."""
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The sorted labels of the non-empty partitions, with the null partition first."""
        return sorted(self._folders, key=lambda label: (label != _NO_PARTITION, label))

    @property
    def row_count(self) -> int:
        """The row count, which requires a scan only if the last commit retained existing data."""
        return self.read().count() if self._row_count is None else self._row_count

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's Parquet directories, optionally limited to ``partitions``."""
        labels = self._folders if partitions is None else partitions
        return [
            f"{self.path}/{folder}"
            for label in labels
            for folder in self._folders.get(label, ())
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``partitions``."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        folders = tuple(sorted(self.folders(partitions)))
        if folders not in self._listed:
            self._listed[folders] = self._scan(self._schema, list(folders))
        return self._listed[folders]

    def read_or_empty(
        self, schema: StructType | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with ``schema`` if the table does not exist."""
        return (
            self.read(partitions)
            if self.exists
            else create_local_dataframe(self.spark, [], schema)
        )

    def partition_label(self) -> Column:
        """Return an expression for each row's partition label."""
        if self._partition_by is None:
            return lit(_NO_PARTITION)
        return coalesce(self._partition_by.cast("string"), lit(_NO_PARTITION))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        return self.holding(
            [row[0] for row in df.select(self.partition_label()).distinct().collect()]
        )

    def holding(self, labels: Collection[str]) -> list[str]:
        """Return the partitions that may contain rows whose :meth:`partition_label` is in ``labels``."""
        return [label for label in self.partitions if label in labels]

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        *,
        unless_empty: bool = False,
        arranged: bool = False,
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        With ``unless_empty``, an empty input leaves the table unchanged. For ``arranged``, see :meth:`stage`.
        """
        staged = self.stage(df, arranged=arranged)
        if staged.row_count or not unless_empty:
            self.publish(staged, dropping=self.partitions, notes=notes)
        return staged.row_count

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> int:
        """Append ``df`` and return the number of rows written."""
        staged = self.stage(df)
        self.publish(staged, notes=notes)
        return staged.row_count

    def stage(self, df: DataFrame, *, arranged: bool = False) -> StagedWrite:
        """Write ``df`` without committing it, so it is not yet visible to readers.

        Each partition's files are sorted by the first column, so key lookups can skip most Parquet pages.
        Set ``arranged`` to skip the shuffle for data from :func:`repartition_for_write` or read directly
        from this table. If that data includes ``PARTITION_LABEL_COLUMN`` and Spark knows it is already
        sorted, the sort is skipped too.
        """
        folder = f"data-{uuid.uuid4().hex}"
        if self._partition_by is None:
            row_count = write_table_files(df, f"{self.path}/{folder}")
            return StagedWrite(
                df.schema, {_NO_PARTITION: folder} if row_count else {}, row_count
            )
        if arranged and PARTITION_LABEL_COLUMN in df.columns:
            df, labelled_df = df.drop(PARTITION_LABEL_COLUMN), df.withColumnRenamed(
                PARTITION_LABEL_COLUMN, _PARTITION
            )
        else:
            labelled_df = df.withColumn(_PARTITION, self.partition_label())
        if not arranged:
            labelled_df = repartition_for_write(labelled_df, col(_PARTITION))
        labelled_df = labelled_df.sortWithinPartitions(_PARTITION, df.columns[0])
        row_count = write_table_files(labelled_df, f"{self.path}/{folder}", _PARTITION)
        partition_dirs = self._files.names(f"{self.path}/{folder}/{_PARTITION}=*")
        return StagedWrite(
            df.schema,
            {name.split("=", 1)[1]: f"{folder}/{name}" for name in partition_dirs},
            row_count,
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read back the files written by :meth:`stage`."""
        return self._scan(
            staged.schema,
            [f"{self.path}/{folder}" for folder in staged.folders.values()],
        )

    def publish(
        self,
        *staged: StagedWrite,
        dropping: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically commit a version that drops the partitions in ``dropping`` and adds the staged writes."""
        folders = {
            label: list(paths)
            for label, paths in self._folders.items()
            if label not in dropping
        }
        schema = staged[0].schema
        for other_schema in [write.schema for write in staged] + (
            [self._schema] if folders else []
        ):
            if other_schema.simpleString() != schema.simpleString():
                raise ValueError(
                    f"{self.path} holds {other_schema.simpleString()}, not {schema.simpleString()}"
                )
        row_count = None if folders else sum(write.row_count for write in staged)
        for write in staged:
            for label, folder in write.folders.items():
                folders.setdefault(label, []).append(folder)
        manifest = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "folders": folders,
            "row_count": row_count,
            "notes": {**self.notes, **(notes or {})},
        }
        self._files.create_text(
            f"{self.path}/_versions/{manifest['version']:010d}.json",
            json.dumps(manifest),
        )
        self._adopt(manifest)

    def compact(self, min_folders: int = 4) -> list[str]:
        """Compact partitions that appends have spread over at least ``min_folders`` directories; return their labels."""

        def compact_partition(label: str) -> StagedWrite:
            folder = f"data-{uuid.uuid4().hex}"
            row_count = write_table_files(
                self.read([label]).hint("rebalance"), f"{self.path}/{folder}"
            )
            return StagedWrite(self._schema, {label: folder}, row_count)

        fragmented = [
            label
            for label in self.partitions
            if len(self._folders[label]) >= min_folders
        ]
        if fragmented:
            self.publish(
                *map_concurrently(self.spark, compact_partition, fragmented),
                dropping=fragmented,
            )
        return fragmented

    def retired_versions(self) -> list[str]:
        """Return the manifests of older versions, which a retention job may expire along with their data."""
        return [
            f"{self.path}/_versions/{name}"
            for name in self._files.names(f"{self.path}/_versions/*.json")[:-1]
        ]

    def retired_folders(self) -> list[str]:
        """Return directories left by older versions and failed writes, for a retention job to expire between runs."""
        active_folders = {
            folder for paths in self._folders.values() for folder in paths
        }
        active_data_dirs = {folder.split("/")[0] for folder in active_folders}
        unreferenced = []
        for data_dir in self._files.names(f"{self.path}/data-*"):
            if data_dir in active_data_dirs:
                partition_dirs = self._files.names(
                    f"{self.path}/{data_dir}/{_PARTITION}=*"
                )
                unreferenced += [
                    f"{data_dir}/{name}"
                    for name in partition_dirs
                    if f"{data_dir}/{name}" not in active_folders
                ]
            else:
                unreferenced.append(data_dir)
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _adopt(self, manifest: dict[str, Any]) -> None:
        self.version = manifest["version"]
        self.notes = manifest["notes"]
        self._schema = StructType.fromJson(manifest["schema"])
        self._folders = manifest["folders"]
        self._row_count = manifest["row_count"]
        self._listed = {}

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)


class DatedTable(Table):
    """A table partitioned by day on the column ``date``, so that an update rewrites only the affected days.

    While the table directory and the incoming data are small, it is partitioned by month instead, because
    rewriting a month is then cheaper than handling thirty files. Once the table has grown, each monthly
    partition is split into daily partitions the next time it is rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, date: str) -> None:
        super().__init__(spark, path, partition_by=col(date))
        self._date = date
        self._expected_bytes = 0

    def expect(self, *source_dfs: DataFrame) -> None:
        """Include the stored source tables' size when choosing partition granularity. Call before the first write."""
        self._expected_bytes = sum(map(estimated_bytes, source_dfs))

    def partition_label(self) -> Column:
        """Return an expression for each row's daily or monthly partition label."""
        return (
            super().partition_label()
            if self._is_daily
            else coalesce(format_month(self._date), lit(_NO_PARTITION))
        )

    def holding(self, labels: Collection[str]) -> list[str]:
        """Return the daily and monthly partitions that overlap any of ``labels``."""
        requested = set(labels)
        months = {label[:7] for label in labels}
        return [
            label
            for label in self.partitions
            if label in requested or label in months or label[:7] in requested
        ]

    def between(self, start: dt.date, end: dt.date) -> list[str]:
        """Return the partitions that overlap an inclusive date range."""
        return [
            label
            for label in self.partitions
            if start.isoformat()[: len(label)] <= label <= end.isoformat()
        ]

    @cached_property
    def _is_daily(self) -> bool:
        if any(len(label) > 7 for label in self.partitions):
            return True
        total_bytes = self._expected_bytes + (
            self._files.size(self.path) if self.exists else 0
        )
        return total_bytes >= int(
            self.spark.conf.get(DAY_PARTITION_BYTES, str(DEFAULT_DAY_PARTITION_BYTES))
        )


def read_layer_table(
    spark: SparkSession, layer_dir: str, name: str
) -> DataFrame | None:
    """Read the table ``name`` from a layer, or return None if it does not exist.

    Also supports plain Parquet directories, such as those written by other tools or a streaming file sink.
    """
    path = f"{layer_dir}/{name}"
    table = Table(spark, path)
    if table.exists:
        return tune_task_size(table.read())
    if FileSystem(spark, path).last_name(f"{path}/{{*.parquet,*=*}}"):
        return tune_task_size(spark.read.parquet(path))
    return None


def require_layer_table(spark: SparkSession, layer_dir: str, name: str) -> DataFrame:
    """Like :func:`read_layer_table`, but raise ``FileNotFoundError`` if the table does not exist."""
    df = read_layer_table(spark, layer_dir, name)
    if df is None:
        raise FileNotFoundError(f"there is no table at {layer_dir}/{name}")
    return df
