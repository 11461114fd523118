"""An exact similarity join in the metric space of sets under Jaccard distance.

Pivots partition a region into Voronoi cells. If two sets within the radius ``r`` of each other fall into
different cells, the triangle inequality puts each at most ``2r`` farther from the other's pivot than
from its own. Sets in that window are therefore replicated to the later cell, and each cell is then joined
independently and recursively (Jacox and Samet, TODS 2008; Silva and Reed, SIGMOD 2012).

Spark partitions recursively until a region fits in one task, which finishes the join locally. A region that
pivots cannot split, such as one large cluster of near-duplicates, is tiled across tasks. Near-duplicates may
match their original but not each other, so one pivot is the region's most central set; the rest are random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.arrays import from_list_array, segment_ids, run_start_mask
from cartlake.operators.joins import skew_join, union_by_name
from cartlake.operators.keys import KeySet
from cartlake.sources.scratch import materialize, materialize_with_metrics

MAX_REGION_SHINGLES = 1 << 20
_REGION_SETS = 256
_NUM_PIVOTS = 8
_BRUTE_FORCE_THRESHOLD = 8
# A split must leave at most this fraction of the candidate pairs, which also guarantees termination.
_SPLIT_THRESHOLD = 0.8
_EPSILON = 1e-9


class BitsetMatrix:
    """One task's sets, encoded as bitset rows over the elements that occur in at least two sets."""

    def __init__(self, sets: pa.ChunkedArray, percent: int) -> None:
        values, offsets = from_list_array(sets)
        self.percent = percent
        self.sizes = np.diff(offsets)
        order = np.argsort(values)
        is_run_start = run_start_mask(values[order])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        column = np.cumsum(is_run_start & is_shared, dtype=np.uint64)[is_shared]
        self._bits = np.zeros(
            (len(self.sizes), int(column.max(initial=0)) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self._bits,
            (segment_ids(offsets)[order[is_shared]], column // 64),
            np.uint64(1) << column % 64,
        )

    def compare(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard distances from ``one`` to ``others``, and a match mask computed with integer arithmetic."""
        nonzero = np.flatnonzero(self._bits[one])
        overlap = np.bitwise_count(
            self._bits[others[:, None], nonzero] & self._bits[one, nonzero]
        ).sum(1, dtype=np.int64)
        overlap[others == one] = self.sizes[one]
        union = self.sizes[one] + self.sizes[others] - overlap
        return 1 - overlap / union, 100 * overlap >= self.percent * union

    def cells(self, region: np.ndarray, pivots: np.ndarray) -> dict[int, np.ndarray]:
        """Return each pivot's Voronoi cell plus the windows of earlier cells, skipping pivots too close to another."""
        window = 2 * (100 - self.percent) / 100 + _EPSILON
        selected: list[int] = []
        for pivot in pivots.tolist():
            if (self.compare(pivot, np.array(selected, int))[0] > window).all():
                selected.append(pivot)
        distances = np.array([self.compare(pivot, region)[0] for pivot in selected])
        in_cell = (distances <= distances.min(0) + window) & (
            np.arange(len(selected))[:, None] >= distances.argmin(0)
        )
        return {
            pivot: region[mask] for pivot, mask in zip(selected, in_cell, strict=True)
        }

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield set indices with the indices of their matches. Every matching pair appears at least once."""
        pending = [np.arange(len(self.sizes))]
        while pending:
            region = pending.pop()
            if len(region) > _BRUTE_FORCE_THRESHOLD:
                cells = self.cells(
                    region, region[:: -(-len(region) // _NUM_PIVOTS)]
                ).values()
                if (
                    sum(len(cell) ** 2 for cell in cells)
                    <= _SPLIT_THRESHOLD * len(region) ** 2
                ):
                    pending.extend(cells)
                    continue
            for start, index in enumerate(region[:-1].tolist(), 1):
                yield index, region[start:][self.compare(index, region[start:])[1]]


def join_regions(
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    *,
    spanning: bool,
    capacity: int = MAX_REGION_SHINGLES,
) -> DataFrame:
    """Return edges ``a``, ``b`` between documents in the same region that are at least ``percent`` similar.

    ``members`` has ``region``, ``node``, ``size`` and ``centrality``, which only affects pivot selection;
    ``sets`` has ``node``, ``doc_id`` and ``shingles``.

    Each task processes about ``capacity`` shingles. Edges may be duplicated. With ``spanning``, edges between
    already connected documents are omitted, so a cluster of near-duplicates takes linear work.
    """
    weight = col("size") + capacity // _REGION_SETS
    members = members.select(
        "region", "node", weight.alias("weight"), col("centrality").cast("double")
    )
    leaves, pivot_edges = [], []
    is_oversized = col("load") > capacity
    while True:
        loads = members.groupBy("region").agg(
            F.sum("weight").alias("load"), F.count("*").alias("n_sets")
        )
        with_load, metrics = materialize_with_metrics(
            skew_join(members, loads.filter("n_sets > 1"), "region"),
            crowded=count_if(is_oversized),
        )
        leaves.append(with_load.filter(~is_oversized).select("region", "node"))
        if not metrics["crowded"]:
            break
        partitioned = _partition_by_pivots(
            with_load.filter(is_oversized), sets, percent, capacity
        )
        unsplit = partitioned.filter("NOT separated")
        leaves.append(
            _tiles(
                (
                    unsplit
                    if spanning
                    else unsplit.withColumn("ball", lit(None).cast("long"))
                ),
                capacity,
            )
        )
        pivot_edges.append(
            unsplit.select(col("doc_id").alias("a"), explode("linked").alias("b"))
        )
        cells = partitioned.filter("separated").withColumn("cell", explode("cells"))
        members = cells.select(
            xxhash64("region", "cell").alias("region"), "node", "weight", "centrality"
        )
    leaf_sets = skew_join(
        union_by_name(leaves), sets.select("node", "doc_id", "shingles"), "node"
    )
    edges = leaf_sets.groupBy("region").applyInArrow(
        lambda leaf: _join_leaf(percent, spanning, leaf), "a long, b long"
    )
    return union_by_name([edges, *pivot_edges]).filter("a != b")


def _join_leaf(percent: int, spanning: bool, region: pa.Table) -> pa.Table:
    region = region.sort_by("doc_id")
    ids = region["doc_id"].to_numpy()
    edges = BitsetMatrix(region["shingles"], percent).links()
    if spanning:
        roots = _find_component_roots(len(ids), edges)
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[roots[non_roots]], "b": ids[non_roots]})
    pairs = np.array(
        [(node, neighbor) for node, neighbors in edges for neighbor in neighbors], int
    ).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _find_component_roots(
    count: int, edges: Iterator[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each set's connected component."""
    roots = np.arange(count)
    for node, neighbors in edges:
        roots_to_merge = roots[np.append(neighbors, node)]
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def _partition_by_pivots(
    crowded: DataFrame, sets: DataFrame, percent: int, capacity: int
) -> DataFrame:
    """Add each member's ``cells``, its ``linked`` pivots, their component (``ball``) and a ``separated`` region flag.

    Each region is hash-partitioned into slices, and its pivots are replicated to every slice.
    """
    n_slices = _slice_count(col("load"), capacity)
    node_hash = xxhash64("node", "region")
    keys = ("region", "load", "n_sets")
    sampled = crowded.groupBy(*keys, pmod(node_hash, lit(_NUM_PIVOTS - 1))).agg(
        min_by("node", node_hash).alias("node")
    )
    central = crowded.groupBy(*keys).agg(
        max_by("node", struct("centrality", node_hash)).alias("node")
    )
    pivots = central.union(sampled.select(*central.columns)).distinct()
    replicated = pivots.select(
        "region", "node", explode(sequence(lit(0), n_slices - 1)).alias("slice")
    )
    sliced = union_by_name(
        [crowded.withColumn("slice", pmod(xxhash64("node"), n_slices)), replicated]
    )
    member_sets = KeySet.stored(crowded, "node").keep(
        sets.select("node", "doc_id", "shingles")
    )
    schema = (
        "region long, node long, doc_id long, weight long, centrality double, load long, n_sets long, "
        "cells array<long>, linked array<long>, ball long"
    )
    groups = skew_join(sliced, member_sets, "node").groupBy("region", "slice")
    assigned = materialize(
        groups.applyInArrow(lambda rows: _partition_slice(percent, rows), schema)
    )
    cell_sizes = (
        assigned.select("region", "n_sets", explode("cells"))
        .groupBy("region", "n_sets", "col")
        .count()
    )
    pair_fraction = F.sum(F.pow(col("count") / col("n_sets"), 2))
    split_flags = cell_sizes.groupBy("region").agg(
        (pair_fraction <= _SPLIT_THRESHOLD).alias("separated")
    )
    return materialize(skew_join(assigned, split_flags, "region"))


def _partition_slice(percent: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("node")
    sets = BitsetMatrix(rows["shingles"], percent)
    nodes = rows["node"].to_pylist()
    ids = rows["doc_id"].to_pylist()
    is_pivot = rows["weight"].is_null().to_numpy()
    pivots = np.flatnonzero(is_pivot)
    region = np.flatnonzero(~is_pivot)
    cells = [[] for _ in nodes]
    linked = [[] for _ in nodes]
    ball = [None] * len(nodes)
    for pivot, members in sets.cells(region, pivots).items():
        for member in members:
            cells[member].append(nodes[pivot])
    roots = _find_component_roots(
        len(nodes),
        ((pivot, pivots[sets.compare(pivot, pivots)[1]]) for pivot in pivots),
    )
    for pivot in pivots[::-1]:
        for member in region[sets.compare(pivot, region)[1]]:
            linked[member].append(ids[pivot])
            ball[member] = nodes[roots[pivot]]
    input_cols = {
        name: rows[name]
        for name in (
            "region",
            "node",
            "doc_id",
            "weight",
            "centrality",
            "load",
            "n_sets",
        )
    }
    list_type = pa.list_(pa.int64())
    new_cols = {
        "cells": pa.array(cells, list_type),
        "linked": pa.array(linked, list_type),
        "ball": pa.array(ball, pa.int64()),
    }
    return pa.table(input_cols | new_cols).take(region)


def _tiles(stuck: DataFrame, capacity: int) -> DataFrame:
    """Split regions into two-slice tiles that cover every pair of members, except pairs within the largest ball.

    That ball's members are already connected through its pivots, so they are only compared with members outside it.
    """
    balls = (
        stuck.filter("ball IS NOT NULL")
        .groupBy("region", "ball")
        .agg(F.sum("weight").alias("inner_load"))
    )
    largest = balls.groupBy("region").agg(
        F.max(struct("inner_load", col("ball").alias("core"))).alias("largest")
    )
    joined = skew_join(
        stuck, largest.select("region", "largest.*"), "region", "left"
    ).fillna({"inner_load": 0})
    n_outer = _slice_count(col("load") - col("inner_load"), capacity // 2)
    n_inner = _slice_count(col("inner_load"), capacity // 2)
    is_inner = col("ball") == col("core")
    node_hash = xxhash64("node")
    slice_id = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    partner_ids = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    paired = joined.filter(n_outer > 0).select(
        "region", "node", slice_id.alias("own"), explode(partner_ids).alias("partner")
    )
    tile_id = xxhash64("region", least("own", "partner"), greatest("own", "partner"))
    return paired.select(tile_id.alias("region"), "node")


def _slice_count(load: Column, capacity: int) -> Column:
    return least(ceil(load / capacity), col("n_sets"))
