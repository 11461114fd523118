from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cartlake.plans.silver import clean
from cartlake.shop import BRONZE, SILVER, raw_schema
from cartlake.sources.scratch import create_local_dataframe
from cartlake.sources.tables import Table

day = dt.date.fromisoformat


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_local_dataframe(spark, rows, schema)


def raw(spark: SparkSession, table: str, *rows: tuple) -> DataFrame:
    """Create a raw table DataFrame. The last value of each row is its batch date as an ISO string."""
    return create_local_dataframe(
        spark, [(*row[:-1], day(row[-1])) for row in rows], raw_schema(BRONZE[table])
    )


def build_silver_tables(
    spark: SparkSession, **rows_by_table: list[tuple]
) -> dict[str, DataFrame]:
    """Build all six silver tables from raw rows. Omitted tables are empty."""
    now = dt.datetime.now(dt.UTC)
    return {
        name: clean(spec, raw(spark, name, *rows_by_table.get(name, ())), now)
        for name, spec in SILVER.items()
    }


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in values(df, name)]


def write_landing_files(landing_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(text, encoding="utf-8")
    return str(landing_dir)


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def failing_publish(table: str, times: int = 1) -> Iterator[None]:
    """Simulate a crash by failing the next ``times`` writes to ``table`` after their files are written."""
    original_publish = Table.publish
    failures = iter(range(times))

    def flaky_publish(self: Table, *args, **kwargs) -> None:
        if self.path.endswith(f"/{table}") and next(failures, None) is not None:
            raise OSError("failure made up for the test")
        original_publish(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", flaky_publish)
        yield


@contextmanager
def recorded_writes() -> Iterator[list[str]]:
    """Record the physical plan of every Parquet write, for both tables and scratch data."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(self: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(self._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield plans


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#\d+", names))
        for names in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@contextmanager
def recorded_shuffles() -> Iterator[list[set[str]]]:
    """Record the result of :func:`get_shuffle_columns` for every Parquet write."""
    original_parquet = DataFrameWriter.parquet
    shuffle_columns = []

    def parquet_spy(self: DataFrameWriter, *args, **kwargs) -> None:
        shuffle_columns.extend(get_shuffle_columns(self._df))
        original_parquet(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield shuffle_columns


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring order.

    SQL cannot reproduce the load time, so ``ingestion_timestamp`` is only checked for nulls if ``expected`` omits it.
    """
    if (
        "ingestion_timestamp" in actual.column_names
        and "ingestion_timestamp" not in expected.column_names
    ):
        assert actual["ingestion_timestamp"].null_count == 0
        actual = actual.drop_columns("ingestion_timestamp")
    assert _types(actual) == _types(expected)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    if _sorted_columns(actual, columns) == _sorted_columns(expected, columns):
        return
    actual_counts, expected_counts = (
        Counter(zip(*[table[name].to_pylist() for name in columns]))
        for table in (actual, expected)
    )
    extra_rows, missing_rows = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra_rows) == len(missing_rows), (extra_rows[:3], missing_rows[:3])
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(map(_approx_equal, actual_row, expected_row)), (
            columns,
            actual_row,
            expected_row,
        )


def _sorted_columns(table: pa.Table, columns: list[str]) -> list[pa.ChunkedArray]:
    return (
        table.select(columns).sort_by([(name, "ascending") for name in columns]).columns
    )


def _types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _approx_equal(a: object, b: object) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )
