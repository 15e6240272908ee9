"""Distributed connected components for graphs too large for a single machine."""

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

from gradewood.llm.documents import join_skewed_groups
from gradewood.sources.scratch import ScratchDir


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the `component` of each `node` connected to another node by the edges (`a`, `b`).

    Each component is labelled with an arbitrary member node. In each iteration, every node is
    assigned to the neighbour (or itself) with the lowest random priority, and the resulting groups
    are contracted. This removes a constant fraction of the nodes, so even a long chain converges in
    O(log n) iterations (Bögeholz et al., "In-database connected component analysis", 2020).

    The result is backed by tables in `scratch`. To avoid skew, the edges of high-degree nodes are
    partially aggregated before grouping and salted in joins.
    """
    assignment_history = []
    edges = scratch.keep(_normalize_edges(edges))
    while not edges.isEmpty():
        assignments = scratch.keep(
            _assign_components(edges, seed=len(assignment_history))
        )
        assignment_history.append(assignments)
        for endpoint, opposite in (("a", "b"), ("b", "a")):
            edges = join_skewed_groups(
                edges, opposite, assignments.toDF(endpoint, "moved"), endpoint
            )
            edges = edges.select(col("moved").alias(endpoint), opposite).distinct()
        edges = scratch.keep(_normalize_edges(edges))

    labels = (
        assignment_history.pop()
        if assignment_history
        else edges.toDF("node", "component")
    )
    for assignments in reversed(assignment_history):
        merged = join_skewed_groups(
            assignments, "node", labels.toDF("component", "later"), "component", "left"
        )
        merged = merged.select(
            "node", coalesce("later", "component").alias("component")
        )
        labels = scratch.keep(merged)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    priority_a, priority_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(priority_a <= priority_b, col("a")).otherwise(col("b")).alias("leader"),
        least(priority_a, priority_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        min_by("leader", "priority").alias("component")
    )
