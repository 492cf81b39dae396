"""Iterative graph algorithms. Lineage is truncated by materializing to the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    when,
)

from winback.functions.records import create_literal_df, make_struct
from winback.plans.execution import materialize
from winback.plans.joins import skew_safe_join

_CHECKPOINT_INTERVAL = 7

# Broadcast up to this many edges (about 10 MB) to avoid a shuffle join.
MOST_BROADCAST_EDGES = 300_000


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each node of the edges ``(node, other)`` to the ``root`` (minimum node) of its connected component.

    Root nodes are excluded from the result. Alternating large-star and small-star steps (Kiveris et al., 2014)
    flatten a chain in a logarithmic number of iterations and never increase the edge count.
    """
    oriented_edges = undirected_edges.filter("node != other").select(
        greatest("node", "other"), least("node", "other")
    )
    edges = oriented_edges.toDF("node", "other")
    while True:
        edges = materialize(edges, "links")
        symmetric_edges = edges.select(
            stack(lit(2), "node", "other", "other", "node").alias("node", "other")
        )
        if _has_converged(symmetric_edges):
            return edges.distinct().toDF("node", "root")
        edges = _small_star(materialize(_large_star(symmetric_edges), "links"))


def _large_star(symmetric_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("other > node")
    return larger_neighbours.select("other", least("lowest", "node")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges).select(source_node, "lowest").toDF("node", "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``. The join splits high-degree nodes across tasks."""
    return skew_safe_join(
        edges, edges.groupBy("node").agg(F.min("other").alias("lowest")), ["node"]
    )


def _has_converged(symmetric_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbour_bounds = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )
    return neighbour_bounds.filter("lowest < node AND lowest != highest").isEmpty()


def with_node_ids(rows: DataFrame) -> DataFrame:
    """Add a unique, non-negative ``node`` id to each row. Integers are much cheaper to shuffle than string keys."""
    return materialize(rows.withColumn("node", monotonically_increasing_id()), "nodes")


def propagate(
    edges: DataFrame, seed_nodes: Sequence[int], iterations: int
) -> DataFrame:
    """Iterate ``value(target) = sum(weight * value(source))`` over edges ``(source, target, weight)``.

    Seed nodes start at 1 and all other nodes at 0; the result has ``(node, value)`` for the nodes reached.
    Nodes with a high out-degree are split by the join, and nodes with a high in-degree are partially aggregated
    before the shuffle.
    """
    edges = materialize(edges, "edges")
    join_edges = (
        broadcast(edges).join
        if edges.count() <= MOST_BROADCAST_EDGES
        else partial(skew_safe_join, edges)
    )
    seed_rows = [
        make_struct(source=lit(node).cast("bigint"), value=1.0) for node in seed_nodes
    ]
    values = create_literal_df(edges.sparkSession, *seed_rows)
    weighted_sum = F.sum(col("weight") * col("value")).alias("value")
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            values = materialize(values, "values")
        values = (
            join_edges(values, ["source"])
            .groupBy(col("target").alias("source"))
            .agg(weighted_sum)
        )
    return values.toDF("node", "value")
