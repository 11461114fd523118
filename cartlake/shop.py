"""Access to a shop's tables in a data folder. This is the entry point for all named queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType, StructField, StructType

from cartlake.config import DEFAULT_CONFIG, TableKind, TableSpec
from cartlake.operators.cleaning import conform_to_schema
from cartlake.plans import fact_loads
from cartlake.plans.silver import clean, store_silver
from cartlake.session import map_concurrently, tune_task_size, run_concurrently
from cartlake.sources import landing_lines
from cartlake.sources.csv_drops import FOLDERS
from cartlake.sources.files import FileSystem
from cartlake.sources.scratch import scratch_folder
from cartlake.sources.tables import Table, require_layer_table

BRONZE = DEFAULT_CONFIG.bronze()
SILVER = DEFAULT_CONFIG.silver()
DIMENSIONS = tuple(DEFAULT_CONFIG.bronze(TableKind.DIMENSION))
FACTS = tuple(DEFAULT_CONFIG.bronze(TableKind.FACT))


def raw_schema(spec: TableSpec) -> StructType:
    """Return the table's schema with date columns as strings and ``drop_date`` appended."""
    fields = [
        StructField(f.name, StringType() if f.dataType == DateType() else f.dataType)
        for f in spec.schema
    ]
    return StructType([*fields, StructField("drop_date", DateType())])


class Shop:
    """A shop dataset, backed by a warehouse or by ``raw_<table>.parquet`` files containing all drops.

    A folder with a ``bronze`` subfolder is treated as a warehouse, and its stored layers are read.
    Otherwise, silver tables are derived from the raw rows at query time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        """Read all raw rows of a table using its :func:`raw_schema`."""
        schema = raw_schema(BRONZE[name])
        if self._is_warehouse:
            return conform_to_schema(self.stored("bronze", name), schema)
        return tune_task_size(
            self.spark.read.schema(schema).parquet(f"{self.folder}/raw_{name}.parquet")
        )

    def raw_tables(
        self, *names: str, after: dt.date | None = None, until: dt.date | None = None
    ) -> dict[str, DataFrame]:
        """Read the named raw tables (all by default), optionally filtered to ``after < drop_date <= until``."""
        tables = {name: self.raw(name) for name in names or BRONZE}
        if after:
            tables = {
                name: df.filter(col("drop_date") > after) for name, df in tables.items()
            }
        if until:
            tables = {
                name: df.filter(col("drop_date") <= until)
                for name, df in tables.items()
            }
        return tables

    def silver(self, name: str) -> DataFrame:
        """Return a silver table without materializing it, for queries that scan it once."""
        return (
            self.stored("silver", name)
            if self._is_warehouse
            else clean(SILVER[name], self.raw(name))
        )

    def silver_tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the named :meth:`silver` tables (all by default)."""
        return {name: self.silver(name) for name in names or SILVER}

    def stored_silver(
        self, *names: str, until: dt.date | None = None
    ) -> dict[str, DataFrame]:
        """Return materialized silver tables for repeated scans. See :meth:`raw_tables` for the arguments."""
        if self._is_warehouse and until is None:
            return self.silver_tables(*names)
        return store_silver(
            self.spark,
            self.raw_tables(*names, until=until),
            scratch_folder(self.spark, "silver"),
        )

    def stored(self, layer: str, name: str) -> DataFrame:
        """Read a table from a warehouse layer. The table must exist."""
        return require_layer_table(self.spark, f"{self.folder}/{layer}", name)

    def side_table(self, name: str) -> DataFrame:
        """Read the auxiliary feed ``<name>.parquet`` without enforcing a schema."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def landing_lines(self) -> DataFrame:
        """Read raw lines from the folder if it is a landing folder, otherwise from ``landing_lines.parquet``."""
        if FileSystem(self.spark, self.folder).names(f"{self.folder}/{{dim,fact}}"):
            return landing_lines.read_landing(self.spark, self.folder)
        return self.spark.read.schema(landing_lines.SCHEMA).parquet(
            f"{self.folder}/landing_lines.parquet"
        )

    def drop_lines(self, *kinds: TableKind) -> DataFrame:
        """Filter :meth:`landing_lines` to the folders of the given table kinds (both by default)."""
        path_filters = [
            col("file_path").startswith(f"{FOLDERS[kind]}/")
            for kind in kinds or TableKind
        ]
        return self.landing_lines().filter(reduce(or_, path_filters))

    def restored_landing(self, *kinds: TableKind) -> str:
        """Restore :meth:`drop_lines` as CSV files in a new scratch landing folder and return its path."""
        landing_dir = scratch_folder(self.spark, "landing")
        landing_lines.restore_landing(self.drop_lines(*kinds), landing_dir)
        return landing_dir

    def replayed_facts(
        self, cutoff_dates: Sequence[dt.date | None], lookback_days: int = 0
    ) -> Table:
        """Build a new fact table by replaying one load per inclusive drop date cutoff (None loads all drops)."""
        table = fact_loads.fact_table(self.spark, scratch_folder(self.spark, "gold"))
        _, later_snapshots = run_concurrently(
            self.spark,
            lambda: fact_loads.load(table, self.stored_silver(until=cutoff_dates[0])),
            lambda: map_concurrently(
                self.spark,
                lambda until: self.stored_silver(until=until),
                cutoff_dates[1:],
            ),
        )
        for silver in later_snapshots:
            fact_loads.load(table, silver, lookback_days=lookback_days)
        return table

    @cached_property
    def _is_warehouse(self) -> bool:
        return FileSystem(self.spark, self.folder).exists(f"{self.folder}/bronze")
