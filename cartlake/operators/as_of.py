"""As-of join that matches each event to the version of its key in effect on the event date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    isnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from cartlake.sources.scratch import materialize_with_metrics

# Width in days of the date buckets used to match events to versions.
_BLOCK_DAYS = 64


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from: str
) -> DataFrame:
    """Left join each event to its key's latest version with ``valid_from`` on or before ``date_col``.

    ``versions`` must have at most one row per key and date. Each version is replicated to every date
    bucket it overlaps, so this is an equi-join that compares an event with only one bucket's versions
    and never sorts all of a hot key's events together.
    """
    valid_until = lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    last_start = F.max(unix_date(valid_from))
    periods, metrics = materialize_with_metrics(
        versions.withColumn("_until", valid_until), last=last_start
    )
    # No version starts after this date, so later events can be clamped to its bucket.
    max_valid_from = date_from_unix_date(lit(metrics["last"] or 0))
    buckets = explode(
        sequence(_block(valid_from), _block(coalesce("_until", max_valid_from)))
    )
    bucketed_versions = periods.withColumn("_block", buckets).withColumnRenamed(
        key, "_key"
    )
    join_conditions = [
        col(key) == col("_key"),
        _block(least(date_col, max_valid_from)) == col("_block"),
        col(date_col) >= col(valid_from),
        isnull("_until") | (col(date_col) < col("_until")),
    ]
    return events.join(bucketed_versions, join_conditions, "left").drop(
        "_key", "_block", "_until"
    )


def _block(date_col: Column | str) -> Column:
    return floor(unix_date(date_col) / _BLOCK_DAYS)
