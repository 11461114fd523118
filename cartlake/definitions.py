"""Reference implementations of the queries, written in DuckDB SQL over the raw tables.

The files in each package's ``sql`` folder define the expected results and are not tuned for scale.
Tests validate the Spark code against them. ``$name`` expands to the contents of ``name.sql``, and
``$date(text)`` parses ``text`` strictly as ``yyyy-MM-dd``, returning null if it is invalid.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PACKAGES = ("plans", "quality", "reports", "models", "streaming")
_STRICT_DATE = (
    r"(CASE WHEN regexp_full_match(\1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND \1 >= '0001' "
    r"THEN try_cast(\1 AS DATE) END)"
)


@cache
def definition(name: str) -> str:
    """Return the reference SQL for ``name`` with all macros and includes expanded."""
    for package in _PACKAGES:
        sql_file = resources.files(__package__) / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = re.sub(
                r"\$date\(([\w.]+)\)", _STRICT_DATE, sql_file.read_text("utf-8")
            )
            return re.sub(r"\$([a-z_]+)", lambda match: definition(match[1]), sql)
    raise KeyError(f"no SQL definition for {name}")
