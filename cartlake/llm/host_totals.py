"""Aggregate counts across all shards of a host and route the totals to the shards that need them.

Each shard emits partial counts per metric, indexed by 64-bit key. They are shuffled as arrays and
aggregated in key buckets, so no single task holds all the counts of a large host.
"""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum, auto
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, size, when
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.llm import arrays

_SHARDS_PER_BUCKET = 4
_COUNTS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("host", "shard", "shards", "topic", "least", "bucket"), pa.int64())
    | dict.fromkeys(("keys", "values"), pa.list_(pa.int64()))
)
COUNTS_SCHEMA = from_arrow_schema(_COUNTS_ARROW_SCHEMA)


class Metric(IntEnum):
    """The quantity being counted. Totals go to each shard that reported the key, with the exceptions below."""

    PRINTS = auto()
    OUTLINES = auto()
    PAGES = auto()
    SLOT_ZONES = auto()
    REPEATS = auto()
    NOMINEES = auto()
    TEMPLATES = auto()
    SLOT_SIZE = auto()
    SLOT_SHARED = auto()
    MERIT = auto()


_FIRST_SHARD_METRICS = (Metric.PRINTS, Metric.OUTLINES)
_ALL_SHARD_METRICS = (Metric.SLOT_ZONES, Metric.NOMINEES)


class PartialCounts(NamedTuple):
    """A shard's ``values`` for distinct ``keys``. Totals below the ``least`` threshold are dropped."""

    topic: Metric
    keys: np.ndarray
    values: np.ndarray
    least: int = 1


def sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Sum ``values`` by group, using integers so that the result does not depend on their order."""
    sums = np.zeros(num_groups, np.int64)
    reducer.at(sums, groups, values.astype(np.int64))
    return sums


def bucket_partial_counts(
    pages: pa.Table, partial_counts: Iterable[PartialCounts]
) -> pa.Table:
    """Bucket the partial counts of the shard ``pages`` by key, with one row per metric and non-empty bucket."""
    host, shard, num_shards = (
        pages[name][0].as_py() for name in ("host", "shard", "shards")
    )
    tables = [_COUNTS_ARROW_SCHEMA.empty_table()]
    for metric, keys, values, min_total in partial_counts:
        bucket_ids = keys % (1 + num_shards // _SHARDS_PER_BUCKET)
        order, (buckets, sizes) = np.argsort(bucket_ids), np.unique(
            bucket_ids, return_counts=True
        )
        metadata_cols = [
            np.full(len(buckets), int(value))
            for value in (host, shard, num_shards, metric, min_total)
        ]
        list_cols = [
            arrays.to_list_array(column[order], arrays.lengths_to_offsets(sizes))
            for column in (keys, values)
        ]
        tables.append(
            pa.table([*metadata_cols, buckets, *list_cols], schema=_COUNTS_ARROW_SCHEMA)
        )
    return pa.concat_tables(tables).combine_chunks()


def aggregate_host_totals(counts_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`bucket_partial_counts` into totals by ``host`` and target ``shard``."""
    totals_df = counts_df.groupBy("host", "topic", "bucket").applyInArrow(
        lambda bucket: _reduce_bucket(bucket), COUNTS_SCHEMA
    )
    is_all_shard_metric = col("topic").isin(
        [int(metric) for metric in _ALL_SHARD_METRICS]
    )
    target_shards = when(
        is_all_shard_metric, sequence(lit(0), col("shards") - 1)
    ).otherwise(array("shard"))
    return totals_df.select(
        "host",
        explode(target_shards).alias("shard"),
        "shards",
        "topic",
        "keys",
        "values",
    )


def with_page_counts(totals_df: DataFrame) -> DataFrame:
    """Append a ``PAGES`` row for every shard, with its host's distinct fingerprint count under key 0."""
    fingerprints_df = totals_df.where(col("topic") == int(Metric.PRINTS))
    counts_df = fingerprints_df.groupBy("host", "shards").agg(
        array(F.sum(size("keys"))).alias("values")
    )
    per_shard_df = counts_df.withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    return totals_df.unionByName(
        per_shard_df.withColumns({"topic": lit(int(Metric.PAGES)), "keys": lit([0])})
    )


def get_metric_totals(
    totals: pa.Table, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and values for ``metric`` from the totals routed to a shard."""
    rows = totals.filter(pc.equal(totals["topic"], int(metric)))
    return (
        arrays.from_list_array(rows["keys"])[0],
        arrays.from_list_array(rows["values"])[0],
    )


def lookup_totals(totals: pa.Table, metric: Metric, keys: np.ndarray) -> np.ndarray:
    """Return the total for each of ``keys``, or 0 if the shard received none for that key."""
    known_keys, values = get_metric_totals(totals, metric)
    return np.append(values, 0)[
        pc.index_in(keys, pa.array(known_keys)).fill_null(len(known_keys)).to_numpy()
    ]


def _reduce_bucket(bucket: pa.Table) -> pa.Table:
    bucket = bucket.sort_by("shard")
    metric = bucket["topic"][0].as_py()
    min_total = bucket["least"][0].as_py()
    (keys, bounds), (partials, _) = arrays.from_list_array(
        bucket["keys"]
    ), arrays.from_list_array(bucket["values"])
    _, first_idx, groups = np.unique(keys, return_index=True, return_inverse=True)
    totals = sum_by_group(
        groups,
        partials,
        len(first_idx),
        np.bitwise_or if metric == Metric.SLOT_ZONES else np.add,
    )[groups]
    keep_mask = totals >= min_total
    if metric in _FIRST_SHARD_METRICS + _ALL_SHARD_METRICS:
        keep_mask &= first_idx[groups] == np.arange(len(keys))
    elif metric == Metric.REPEATS:
        # Repeats within a shard are already detected by its suffix array.
        keep_mask &= partials < min_total
    bounds = arrays.lengths_to_offsets(keep_mask)[bounds]
    list_cols = [
        arrays.to_list_array(column[keep_mask], bounds) for column in (keys, totals)
    ]
    metadata_cols = bucket.drop_columns(["keys", "values"]).columns
    return pa.table([*metadata_cols, *list_cols], schema=_COUNTS_ARROW_SCHEMA).filter(
        np.diff(bounds) > 0
    )
