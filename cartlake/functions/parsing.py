"""Strict parsing of strings into typed values. Invalid input becomes null regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    try_to_date,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
)

# Patterns for valid input. Spark's casts alone would also accept "2022-1-5", "NaN" or "12d".
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
INTEGER_PATTERN = r"[+-]?[0-9]+"
DOUBLE_PATTERN = r" *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+(?:"[^,]*)?|[^,]*'


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null if it is invalid."""
    return try_to_date(_null_unless_matches(text, DATE_PATTERN))


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid input, unsupported formats or overflow."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, IntegralType):
        return _null_unless_matches(text, INTEGER_PATTERN).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        number = _null_unless_matches(text, DOUBLE_PATTERN).try_cast(data_type)
        return when(F.abs(number) < math.inf, number)
    return text.try_cast(data_type)


def safe_cast(field: StructField, data_type: DataType) -> Column:
    """Cast the column for ``field`` to ``data_type``, parsing strings strictly. Failed casts return null."""
    column = col(field.name)
    if field.dataType == data_type:
        return column
    if isinstance(field.dataType, StringType):
        return parse_text(column, data_type)
    return column.try_cast(data_type)


def date_in_file_name(path: Column) -> Column:
    """Extract the first ``yyyy-MM-dd`` date from the file name in ``path``, or return null."""
    return try_to_date(regexp_extract(substring_index(path, "/", -1), DATE_PATTERN, 0))


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def split_fields(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array, removing enclosing quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({CSV_FIELD_PATTERN})"))

    def unquote(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unquoted).otherwise(field)

    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
