"""Partial broadcast join on the most frequent keys of a dimension that is too large to broadcast in full."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    concat_ws,
    desc,
    octet_length,
)
from pyspark.sql.types import StringType

from cartlake.operators.joins import lookup, union_by_name
from cartlake.operators.keys import KeySet, broadcast_bytes, broadcast_capacity
from cartlake.sources.scratch import materialize_with_metrics

_SAMPLE_ROWS_PER_KEY = 10
# Size of one value in a broadcast hash table, excluding string contents.
_VALUE_BYTES = 16


@dataclass(frozen=True)
class DeferredLookup:
    """A two-phase :func:`lookup` that defers filling in dimension values for rows whose key is in ``common``.

    Common keys are chosen by sampling, which only affects the phase in which a row is joined, never the result.
    """

    dimension: DataFrame
    key: str
    common: DataFrame

    @classmethod
    def of(
        cls, dimension: DataFrame, key: str, fact_df: DataFrame, row_count: int
    ) -> DeferredLookup | None:
        """Build a lookup for the most frequent keys in ``fact_df``, a stored table with ``row_count`` rows.

        Return None if ``fact_df`` is small or the matching dimension rows cannot be broadcast.
        """
        if not 0 < broadcast_capacity(fact_df.select(key)) < row_count:
            return None
        max_bytes = broadcast_bytes(fact_df.sparkSession)
        string_columns = [
            field.name for field in dimension.schema if field.dataType == StringType()
        ]
        row_bytes = octet_length(concat_ws("", *string_columns)) + _VALUE_BYTES * len(
            dimension.columns
        )
        capacity = int(
            max_bytes // (dimension.agg(avg(row_bytes)).first()[0] or max_bytes)
        )
        sample_df = fact_df.select(key).sample(
            min(1.0, _SAMPLE_ROWS_PER_KEY * capacity / row_count), seed=0
        )
        top_keys = (
            sample_df.groupBy(key)
            .count()
            .orderBy(desc("count"), key)
            .limit(capacity)
            .select(key)
        )
        common_df, metrics = materialize_with_metrics(
            KeySet.counted(top_keys, capacity).keep(dimension), size=F.sum(row_bytes)
        )
        # Capacity is based on the average row size, so allow for the selected rows being slightly larger.
        return (
            cls(dimension, key, broadcast(common_df))
            if 0 < (metrics["size"] or 0) <= 1.25 * max_bytes
            else None
        )

    def look_up_rare(self, df: DataFrame) -> DataFrame:
        """Join the dimension for rare keys. Rows with common keys skip the shuffle and get null dimension columns."""
        common_keys = KeySet(self.common.select(self.key), is_broadcast=True)
        return union_by_name(
            [
                lookup(common_keys.drop(df), self.dimension, self.key),
                common_keys.keep(df),
            ]
        )

    def look_up_common(self, df: DataFrame) -> DataFrame:
        """Fill in the values that :meth:`look_up_rare` left null, without shuffling or reordering rows."""
        aliases = {
            name: f"_common_{name}"
            for name in self.dimension.columns
            if name != self.key
        }
        joined_df = df.join(self.common.withColumnsRenamed(aliases), self.key, "left")
        return joined_df.withColumns(
            {name: coalesce(name, aliases[name]) for name in aliases}
        ).select(*df.columns)
