"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cartlake.operators.joins import skew_join
from cartlake.sources.scratch import materialize, materialize_with_count


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each row of ``nodes`` (``node``) with a ``component``, given ``edges`` (``a``, ``b``).

    Each iteration ranks the nodes randomly and maps every node to the lowest-ranked among itself and
    its neighbours. The graph shrinks by a constant factor, so even a long chain converges in a logarithmic
    number of iterations, each cheaper than the last. The label is the ID of a node in the component.
    """
    mappings: list[DataFrame] = []
    edges, edge_count = materialize_with_count(_deduplicate_edges(edges))
    while edge_count:
        representatives = materialize(
            _select_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, representatives)
        edges, edge_count = materialize_with_count(_deduplicate_edges(edges))
    label_stack = [nodes.select("node", col("node").alias("leader")), *mappings]
    resolved_df = label_stack.pop()
    while label_stack:
        resolved_df = _relabel_nodes(label_stack.pop(), "leader", resolved_df)
    return resolved_df.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = skew_join(df, representatives.toDF(column, "_leader"), column, "left")
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")
