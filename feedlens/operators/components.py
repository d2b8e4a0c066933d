"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from feedlens.operators.joins import join_group_aggregates
from feedlens.storage.scratch import materialize, materialize_with_count


def symmetrize_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return each edge in both directions by swapping the values of columns `a` and `b`."""
    both_directions = array(struct(a, b), struct(col(b).alias(a), col(a).alias(b)))
    return edges.select(
        inline(both_directions), *(name for name in edges.columns if name not in (a, b))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` and its `component`, the lowest node id in that component.

    `edges` has two columns of node ids. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each step merges every node into the neighbour with the lowest hash. The graph shrinks
    by a constant factor per step regardless of topology, so a chain of n nodes takes about log n
    steps, and a node's neighbours are only ever aggregated to a minimum.

    The first step prefers each edge's second node. This contracts all nodes pointing at a hub in
    a single step, whereas hashing would merge only half of them.
    """
    remaining_edges, edge_count = materialize_with_count(
        edges.toDF("a", "b").where("a != b")
    )
    labels = remaining_edges.limit(0).toDF("node", "leader")
    leaders_by_step = []
    while edge_count:
        leaders = materialize(_leaders(remaining_edges, step=len(leaders_by_step)))
        leaders_by_step.append(leaders)
        labeled_edges = remaining_edges.join(leaders.toDF("a", "leader_a"), "a")
        labeled_edges = labeled_edges.join(leaders.toDF("b", "leader_b"), "b")
        remaining_edges, edge_count = materialize_with_count(
            _deduplicate_edges(labeled_edges.select("leader_a", "leader_b"))
        )
    for leaders in reversed(leaders_by_step):
        resolved_leaders = leaders.join(
            labels.toDF("leader", "last_leader"), "leader", "left"
        )
        labels = resolved_leaders.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return materialize(
        join_group_aggregates(labels, component_ids, ["leader"]).select(
            "node", "component"
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*edges.columns), greatest(*edges.columns)
    ).toDF("a", "b")
    return canonical_edges.where("a != b").distinct()


def _leaders(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(step), node_col)

    edge_leader = when(
        lit(step > 0) & (hash_node("a") < hash_node("b")), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), edge_leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )
