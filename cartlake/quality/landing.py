"""Audits for issues that bronze ingestion does not report: unexpected files, header mismatches and
malformed lines that it pads, truncates or fills with nulls.

Both reports read the landing folder as a table of ``file_path``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StructType,
)

from cartlake.config import DEFAULT_CONFIG, Config, TableSpec
from cartlake.functions.parsing import date_in_file_name, parse_text, split_fields
from cartlake.sources.csv_drops import drop_prefix
from cartlake.sources.tables import Table

# Values that are guaranteed to parse: numbers too short to overflow, and days that exist in every month.
_PLAIN_FIELD_PATTERNS = {
    IntegerType(): r"-?[0-9]{1,9}",
    LongType(): r"-?[0-9]{1,18}",
    DoubleType(): r"-?[0-9]{1,18}(?:\.[0-9]+)?",
    DateType(): r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}
_PLAIN_TEXT_PATTERN = r'[^,"]++'


def audit_files(lines: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Return one row per file with its table, drop date, line counts and header status.

    Fields are mapped by position, so a ``reordered`` header makes bronze load values into the wrong columns.
    """
    is_body = col("line_no") > 1
    is_blank = trim("line_text") == ""
    counts = lines.groupBy("file_path").agg(
        count_if(is_body & ~is_blank).alias("data_lines"),
        count_if(is_body & is_blank).alias("blank_lines"),
    )
    headers = lines.filter(col("line_no") == 1).select(
        "file_path", split(lower("line_text"), ",").alias("names")
    )

    def check_header(spec: TableSpec) -> Column:
        expected = lit([name.lower() for name in spec.schema.names])
        is_reordered = sort_array("names") == sort_array(expected)
        return (
            when(col("names") == expected, "ok")
            .when(is_reordered, "reordered")
            .otherwise("different")
        )

    files = counts.join(headers, "file_path", "left").withColumn(
        "table_name", _table_name_from_path(config)
    )
    return files.select(
        "file_path",
        "table_name",
        date_in_file_name(col("file_path")).alias("drop_date"),
        "data_lines",
        "blank_lines",
        coalesce(_value_by_table(config, check_header), lit("ignored")).alias(
            "header_status"
        ),
    )


def find_malformed_lines(
    lines: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each malformed data line with its ``reason`` and, for an invalid value, the first ``bad_column``.

    A wrong field count takes precedence over an invalid number, which takes precedence over an
    invalid date. Dates that bronze stores as strings are validated too, since silver will null
    invalid ones. A single regex match accepts most lines; only the rest are split and validated
    field by field.
    """
    line = col("line_text")

    def matches_plain_pattern(spec: TableSpec) -> Column:
        patterns = [
            _PLAIN_FIELD_PATTERNS.get(field.dataType, _PLAIN_TEXT_PATTERN)
            for field in _validation_schema(spec, config)
        ]
        return line.rlike(
            r"\A" + ",".join(f"(?:{pattern})?" for pattern in patterns) + r"\z"
        )

    data_lines = lines.filter((col("line_no") > 1) & (trim(line) != "")).withColumn(
        "table_name", _table_name_from_path(config)
    )
    candidates = data_lines.filter(
        ~_value_by_table(config, matches_plain_pattern)
    ).withColumn("fields", split_fields(line))
    error = _value_by_table(
        config,
        lambda spec: _first_field_error(
            col("fields"), _validation_schema(spec, config)
        ),
    )
    # The inline generator emits no row for a valid line. A filter would be pushed down below the
    # split and re-evaluate it for every field.
    return candidates.select(
        "file_path", "line_no", "table_name", line, inline(array_compact(array(error)))
    )


def malformed_line_table(spark: SparkSession, output_path: str) -> Table:
    """Return the quarantine table for malformed lines, partitioned by table name."""
    return Table(
        spark, f"{output_path}/malformed_lines", partition_by=col("table_name")
    )


def _validation_schema(spec: TableSpec, config: Config) -> StructType:
    """Return the bronze schema, using ``DateType`` for the columns that silver parses as dates."""
    silver_schema = config.silver().get(spec.name, spec).schema
    date_fields = {
        field.name: field for field in silver_schema if field.dataType == DateType()
    }
    return StructType([date_fields.get(field.name, field) for field in spec.schema])


def _first_field_error(fields: Column, schema: StructType) -> Column:
    def build_error(reason: str, column: str | None = None) -> Column:
        return struct(
            lit(reason).alias("reason"), lit(column).cast("string").alias("bad_column")
        )

    error = when(size(fields) < len(schema), build_error("too_few_fields"))
    error = error.when(size(fields) > len(schema), build_error("too_many_fields"))
    for reason, type_class in (("bad_number", NumericType), ("bad_date", DateType)):
        for position, field in enumerate(schema):
            if isinstance(field.dataType, type_class):
                is_unparseable = (fields[position] != "") & parse_text(
                    fields[position], field.dataType
                ).isNull()
                error = error.when(is_unparseable, build_error(reason, field.name))
    return error


def _table_name_from_path(config: Config) -> Column:
    path = col("file_path")
    is_drop = path.endswith(".csv") & (substring_index(path, "/", 2) == path)
    table_names = [
        when(path.startswith(drop_prefix(spec)), name)
        for name, spec in config.bronze().items()
    ]
    return when(is_drop, coalesce(*table_names))


def _value_by_table(config: Config, value_fn: Callable[[TableSpec], Column]) -> Column:
    return coalesce(
        *[
            when(col("table_name") == name, value_fn(spec))
            for name, spec in config.bronze().items()
        ]
    )
