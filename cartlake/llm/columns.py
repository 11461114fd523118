"""Text column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    transform,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return coalesce(col(column_name), lit("")).alias(column_name)


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression each time a higher-order function's lambda references it, which
    would make the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: body(x))[0]


def zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each array element and the next one. The last element is paired with null."""
    return zip_with(values, F.slice(values, 2, size(values)), combine)
