"""Multi-source shortest path lengths."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    every,
    expr,
    isnull,
    lit,
    nvl2,
    pmod,
    xxhash64,
)

from feedlens.operators.groups import GroupSpec, max_group_rows
from feedlens.storage.scratch import materialize, materialize_with_count

PASSES_BEFORE_CONTRACTION = 6
EDGE_COLUMNS = ("source", "target", "length", "region", "contracted")


def shortest_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return `node` and `distance` for every node reachable from `start_nodes`.

    `edges` has source, target and region columns; most paths should stay within one region. Edges
    are partitioned into blocks of bounded size, without splitting small regions. In each pass,
    every block with distance updates from another block relaxes its own edges to convergence.

    A chain that alternates between blocks would need one pass per edge. If the search has not
    converged after a few passes, chains of unreached nodes are contracted before it resumes.
    """
    edges = edges.withColumns({"length": lit(1).cast("long"), "contracted": lit(False)})
    distances = materialize(start_nodes.selectExpr("node", "0L as distance"))
    contraction_history = []
    while True:
        blocks = materialize(_assign_blocks(edges))
        distances, converged = _search(blocks, distances)
        if converged:
            break
        distances = materialize(distances)
        edges, contraction_steps = _contract_edges(blocks, distances)
        contraction_history += contraction_steps
    for incoming_edges in reversed(contraction_history):
        reachable_edges = incoming_edges.join(
            distances.toDF("source", "distance"), "source"
        )
        candidate_distances = reachable_edges.selectExpr(
            "target as node", "distance + length as distance"
        )
        distances = distances.union(
            materialize(_merge_min_distances([candidate_distances]))
        )
    return distances


def _assign_blocks(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    edges, edge_count = materialize_with_count(edges)
    max_rows = max_group_rows(spark)
    block_count = max(edge_count // max_rows + 1, spark.sparkContext.defaultParallelism)
    order_by = [desc("contracted"), "source", "target"]
    numbered_edges = GroupSpec.measured(edges, "region").numbered(
        edges, order_by, "place"
    )
    block_id = pmod(xxhash64("region", ceil(col("place") / max_rows)), lit(block_count))
    return numbered_edges.select(*EDGE_COLUMNS, block_id.alias("block"))


def _search(blocks: DataFrame, known: DataFrame) -> tuple[DataFrame, bool]:
    """Run a bounded number of passes and return the distances and whether they converged.

    Each pass materializes only the distances it improved.
    """
    distance_dfs = [known]
    updates = known.withColumn("found_in", lit(-1).cast("long"))
    for _ in range(PASSES_BEFORE_CONTRACTION):
        active_edges = blocks.join(updates, col("source") == col("node")).where(
            "block != found_in"
        )
        active_blocks, active_count = materialize_with_count(
            active_edges.select("block").distinct()
        )
        distances = _merge_min_distances(distance_dfs)
        if not active_count:
            return distances, True
        updates = materialize(
            blocks.select("source", "target", "length", "block")
            .join(active_blocks, "block", "left_semi")
            .join(distances.toDF("source", "source_distance"), "source", "left")
            .join(distances.toDF("target", "target_distance"), "target", "left")
            .groupBy("block")
            .applyInPandas(_relax_block_edges, updates.schema.toNullable())
        )
        distance_dfs.append(updates.drop("found_in"))
    return _merge_min_distances(distance_dfs), False


def _merge_min_distances(distance_dfs: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, distance_dfs)
        .groupBy("node")
        .agg(F.min("distance").alias("distance"))
    )


def _contract_edges(
    edges: DataFrame, known: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract chains of unreached nodes into shortcut edges.

    Returns the contracted graph and, for each step, the incoming edges of the nodes it removed.
    Each step removes a third of the nodes in every chain, whether directed or bidirectional.
    """
    for endpoint in ("source", "target"):
        edges = edges.join(
            known.toDF(endpoint, f"{endpoint}_distance"), endpoint, "left"
        )
    edges = materialize(edges.withColumn("unreached", isnull("target_distance")))
    has_unreached_endpoint = isnull("source_distance") | col("unreached")
    remaining_edges, edge_count = materialize_with_count(
        edges.where(has_unreached_endpoint)
    )
    contraction_steps = []
    while edge_count > max_group_rows(edges.sparkSession):
        incoming_edges = materialize(
            _select_contractible_edges(
                remaining_edges.where("unreached"), seed=edge_count
            )
        )
        predecessors = incoming_edges.selectExpr(
            "target as source", "struct(source, region, length) as before"
        )
        new_edges, new_edge_count = materialize_with_count(
            remaining_edges.join(incoming_edges, "target", "left_anti")
            .join(predecessors, "source", "left")
            .withColumn("source", nvl2("before", "before.source", "source"))
            .withColumn("region", nvl2("before", "before.region", "region"))
            .where("source != target")
            .groupBy("source", "target", "region", "unreached")
            .agg(F.min(expr("length + coalesce(before.length, 0)")).alias("length"))
        )
        if new_edge_count >= edge_count:
            break
        contraction_steps.append(incoming_edges)
        remaining_edges = new_edges
        edge_count = new_edge_count
    contracted_edges = remaining_edges.withColumn("contracted", lit(True)).select(
        *EDGE_COLUMNS
    )
    return (
        edges.where(~has_unreached_endpoint)
        .select(*EDGE_COLUMNS)
        .union(contracted_edges),
        contraction_steps,
    )


def _select_contractible_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return the incoming edges of a random independent set of nodes with in-degree at most two."""
    source_hash, target_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")
    )
    is_contractible = (count("*") <= 2) & every(target_hash < source_hash)
    candidate_nodes = (
        edges.groupBy("target").agg(is_contractible.alias("simple")).where("simple")
    )
    incoming_edges = edges.join(candidate_nodes, "target", "left_semi")
    return incoming_edges.join(
        incoming_edges.selectExpr("source as target"), "target", "left_anti"
    )


def _relax_block_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Relax a block's edges from the nodes with a known distance and return improved distances."""
    codes, nodes = pd.factorize(pd.concat([edges["source"], edges["target"]]))
    initial_distances = np.empty(len(nodes))
    initial_distances[codes] = pd.concat(
        [edges["source_distance"], edges["target_distance"]]
    ).fillna(np.inf)
    sources, targets = np.split(codes, 2)
    source_order = np.argsort(sources, kind="stable")
    targets = targets[source_order]
    lengths = edges["length"].to_numpy()[source_order]
    out_degree = np.bincount(sources, minlength=len(nodes))
    edge_offsets = np.cumsum(out_degree) - out_degree

    distances = initial_distances.copy()
    frontier = np.flatnonzero(np.isfinite(distances))
    while len(frontier):
        fan_out = out_degree[frontier]
        index_shifts = np.repeat(
            edge_offsets[frontier] - (np.cumsum(fan_out) - fan_out), fan_out
        )
        edge_indices = index_shifts + np.arange(len(index_shifts))
        neighbours = targets[edge_indices]
        candidate_distances = (
            np.repeat(distances[frontier], fan_out) + lengths[edge_indices]
        )
        frontier = np.unique(neighbours[candidate_distances < distances[neighbours]])
        np.minimum.at(distances, neighbours, candidate_distances)
    is_improved = distances < initial_distances
    updates = pd.DataFrame(
        {"node": nodes[is_improved], "distance": distances[is_improved].astype("int64")}
    )
    return updates.assign(found_in=edges["block"].iloc[0])
