"""Warehouse table discovery for SQL access and maintenance."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cartlake.sources.files import FileSystem
from cartlake.sources.tables import Table

# Tables are stored in a warehouse layer or in a streaming job's output directory.
_TABLE_GLOBS = (
    "{bronze,quarantine,silver,gold,logs}/*",
    "live/*/*",
    "live/*/{clean,dirty}/*",
)


def discover_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, Table]:
    """Return the warehouse's tables keyed by relative path, such as ``gold/fact_orders``."""
    fs = FileSystem(spark, warehouse_dir)
    if not fs.exists(warehouse_dir):
        raise FileNotFoundError(f"there is no warehouse at {warehouse_dir}")
    root = f"{fs.absolute(warehouse_dir)}/"
    names = [
        path.removeprefix(root)
        for pattern in _TABLE_GLOBS
        for path in fs.parents(f"{warehouse_dir}/{pattern}/_versions")
    ]
    tables = {name: Table(spark, f"{warehouse_dir}/{name}") for name in sorted(names)}
    return {name: table for name, table in tables.items() if table.exists}


def create_views(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register each table's current snapshot as a temporary view, such as ``gold_fact_orders``; return the names."""
    views = {
        name.replace("/", "_"): table
        for name, table in discover_tables(spark, warehouse_dir).items()
    }
    for view_name, table in views.items():
        table.read().createOrReplaceTempView(f"`{view_name}`")
    return list(views)
