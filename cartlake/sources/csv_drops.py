"""Read and write CSV drops in the landing folder, named ``dim/<table>_*.csv`` and ``fact/<table>_*.csv``.

A drop is a single file or a folder of files, each with a header row. The date in its name is its
delivery date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit, substring_index
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from cartlake.config import TableKind, TableSpec
from cartlake.functions.parsing import safe_cast, date_in_file_name, decode_uri
from cartlake.sources.files import STAGING, FileSystem
from cartlake.sources.scratch import create_local_dataframe

FOLDERS = {TableKind.DIMENSION: "dim", TableKind.FACT: "fact"}
ORIGIN_SCHEMA = (
    StructType().add("source_file", StringType()).add("drop_date", DateType())
)

# Quotes are escaped by doubling, whitespace is preserved, and an empty field represents null.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


def drop_prefix(spec: TableSpec) -> str:
    """Return the path prefix of a table's drops, relative to the landing folder."""
    return f"{FOLDERS[spec.kind]}/{spec.name}_"


def drop_path(spec: TableSpec, drop_date: dt.date, *, dirty: bool = False) -> str:
    """Return the path of a table's drop for ``drop_date``, relative to the landing folder."""
    return f"{drop_prefix(spec)}{'dirty_' if dirty else ''}{drop_date.isoformat()}.csv"


def has_drops(spark: SparkSession, landing_dir: str, spec: TableSpec) -> bool:
    """Return whether the landing folder contains any drops for the table."""
    return (
        FileSystem(spark, landing_dir).last_name(_glob_pattern(landing_dir, spec))
        is not None
    )


def read_drops(spark: SparkSession, landing_dir: str, spec: TableSpec) -> DataFrame:
    """Read all of the table's drops, returning an empty DataFrame if there are none.

    Fields map to columns by position. Short rows are padded, long rows are truncated, and values that
    cannot be cast become null. ``source_file`` and ``drop_date`` are appended to the declared columns.
    """
    if not has_drops(spark, landing_dir, spec):
        return create_local_dataframe(
            spark, [], StructType([*spec.schema, *ORIGIN_SCHEMA])
        )
    return _parse_fields(
        spark.read.schema(_reader_schema(spec))
        .options(**CSV_OPTIONS)
        .csv(_glob_pattern(landing_dir, spec)),
        spec,
    )


def stream_drops(
    spark: SparkSession, landing_dir: str, spec: TableSpec, **options: str
) -> DataFrame:
    """Stream the same rows as :func:`read_drops`, passing ``options`` to the file source."""
    # With the default maxFileAge, Spark skips files over a week older than the newest file it has seen.
    reader = spark.readStream.schema(_reader_schema(spec)).option(
        "maxFileAge", "36500d"
    )
    return _parse_fields(
        reader.options(**CSV_OPTIONS, **options).csv(_glob_pattern(landing_dir, spec)),
        spec,
    )


def write_drop(df: DataFrame, landing_dir: str, rel_path: str) -> int:
    """Write ``df`` as a drop at ``rel_path`` in the landing folder and return the row count.

    The drop is published atomically, and empty input creates no drop. An existing drop at that path is
    archived for auditing under ``_superseded``, which no job loads. Drops are read line by line to keep
    large files splittable, so a value with a line break raises ``ValueError`` and nothing is published.
    """
    fs = FileSystem(df.sparkSession, landing_dir)
    observation = Observation()
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    newline_counts = [
        count_if(df[name].contains("\n") | df[name].contains("\r")).alias(name)
        for name in string_cols
    ]
    with fs.temporary_folder(f"{landing_dir}/{STAGING}") as staging_dir:
        df.observe(
            observation, count("*").alias("_rows"), *newline_counts
        ).write.options(**CSV_OPTIONS).csv(f"{staging_dir}/drop")
        metrics = observation.get
        if invalid_cols := [name for name in string_cols if metrics[name]]:
            raise ValueError(
                f"cannot write {rel_path}: a drop holds one record per line, but {invalid_cols} have line breaks"
            )
        fs.swap_in(
            f"{staging_dir}/drop" if metrics["_rows"] else None, landing_dir, rel_path
        )
    return metrics["_rows"]


def _glob_pattern(landing_dir: str, spec: TableSpec) -> str:
    return f"{landing_dir}/{drop_prefix(spec)}*.csv"


def _reader_schema(spec: TableSpec) -> StructType:
    """Return the schema with non-integer columns as strings, since the CSV reader only parses integers strictly."""
    schema = StructType()
    for field in spec.schema:
        schema.add(
            field.name,
            (
                field.dataType
                if isinstance(field.dataType, IntegralType)
                else StringType()
            ),
        )
    return schema


def _parse_fields(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    prefix = drop_prefix(spec)
    suffix = substring_index(
        substring_index("_metadata.file_path", f"/{prefix}", -1), "/", 1
    )
    typed_df = raw_df.select(
        *[
            safe_cast(raw_df.schema[field.name], field.dataType).alias(field.name)
            for field in spec.schema
        ],
        concat(lit(prefix), decode_uri(suffix)).alias("source_file"),
    )
    return typed_df.withColumn("drop_date", date_in_file_name(col("source_file")))
