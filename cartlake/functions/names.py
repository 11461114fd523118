"""Split and join personal names. The only delimiter is a space (U+0020), and values are not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, instr, substr, substring_index, trim, when


def split_name(full_name: Column) -> tuple[Column, Column]:
    """Split on the first space into first and last name. The last name is null if there is no space."""
    space_pos = instr(full_name, " ")
    return substring_index(full_name, " ", 1), when(
        space_pos > 0, substr(full_name, space_pos + 1)
    )


def compose_full_name(first_name: Column, last_name: Column) -> Column:
    """Join first and last name with a space, omitting the last name if it is null or blank."""
    return when(trim(last_name) != "", concat_ws(" ", first_name, last_name)).otherwise(
        first_name
    )
