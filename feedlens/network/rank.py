"""PageRank over the bipartite graph of users and the feeds they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedlens.network.follows import FollowGraph, follows
from feedlens.operators.bipartite import LEFT, OTHER_SIDE, RIGHT, BipartiteGraph
from feedlens.settings import require_non_negative_int
from feedlens.sources.tables import read_table
from feedlens.storage.scratch import materialize


def feed_rank(feeds: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each address's PageRank from a random walk between users and their feeds.

    Scores start uniform over users and addresses, and sum to 1 across both. An address's score
    depends only on the users' previous scores and vice versa, so each iteration only needs to
    update one side.
    """
    require_non_negative_int("steps", steps)
    follow_graph = FollowGraph.of(follows(feeds))
    with BipartiteGraph(follow_graph.edges.select("user_id", "address")) as graph:
        uniform_score = 1 / max(sum(graph.node_counts.values()), 1)
        side = RIGHT if steps % 2 == 0 else LEFT
        scores = graph.nodes(side).withColumn("score", lit(uniform_score))
        for _ in range(steps):
            contributions = scores.withColumn("score", col("score") / col("degree"))
            contribution_sums = graph.neighbour_sums(contributions, side)
            scores = contribution_sums.withColumn(
                "score", (1 - damping) * uniform_score + damping * col("score")
            )
            side = OTHER_SIDE[side]
        scores = materialize(scores.select(col("node").alias("address"), "score"))
    return follow_graph.addresses.join(scores, "address").drop("address")


def run_feed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feeds by PageRank over the follow graph."""
    return feed_rank(read_table(spark, data_dir, "feeds"))
