"""Community detection on the bipartite graph of users and the feeds they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from feedlens.network.follows import FollowGraph, follows
from feedlens.operators.bipartite import LEFT, RIGHT, BipartiteGraph
from feedlens.operators.coclustering import (
    assign_clusters_by_modularity,
    spectral_clusters,
)
from feedlens.sources.tables import read_table

DEFAULT_NUM_COMMUNITIES = 14
REFINEMENT_ITERATIONS = 2


def assign_communities(
    follow_graph: FollowGraph, communities: int
) -> tuple[DataFrame, DataFrame]:
    """Return the degree (`links`) and `community_id` of each user_id and of each address.

    Starts from a spectral clustering of the users, then refines it by alternately reassigning
    addresses and users by modularity.
    """
    with BipartiteGraph(follow_graph.edges.select("user_id", "address")) as graph:
        users_df = spectral_clusters(graph, communities)
        for _ in range(REFINEMENT_ITERATIONS):
            addresses_df = assign_clusters_by_modularity(
                graph, users_df, LEFT, communities
            )
            users_df = assign_clusters_by_modularity(
                graph, addresses_df, RIGHT, communities
            )
    columns = "links", "community_id"
    return users_df.toDF("user_id", *columns), addresses_df.toDF("address", *columns)


def reading_communities(
    feeds: DataFrame, communities: int = DEFAULT_NUM_COMMUNITIES
) -> DataFrame:
    """Assign every follower and followed feed to one of at most `communities` communities.

    Returns one row per member: member_type ('user' or 'feed'), user_id or feed_url, community_id,
    degree (`links`), intra-community degree (`links_inside`), and the community's user and feed
    counts.
    """
    follow_graph = FollowGraph.of(follows(feeds))
    users_df, addresses_df = assign_communities(follow_graph, communities)
    internal_edges_df = follow_graph.edges.join(users_df.drop("links"), "user_id").join(
        addresses_df, ["address", "community_id"], "left_semi"
    )
    members_df = _build_member_rows(users_df, internal_edges_df, "user").unionByName(
        _build_member_rows(addresses_df, internal_edges_df, "feed").join(
            follow_graph.addresses, "address"
        ),
        allowMissingColumns=True,
    )
    community_sizes_df = (
        users_df.unionByName(addresses_df, allowMissingColumns=True)
        .groupBy("community_id")
        .agg(
            count("user_id").alias("community_users"),
            count("address").alias("community_feeds"),
        )
    )
    return members_df.join(broadcast(community_sizes_df), "community_id").select(
        "member_type",
        "user_id",
        "feed_url",
        col("community_id").cast("long").alias("community_id"),
        "links",
        "links_inside",
        "community_users",
        "community_feeds",
    )


def modularity(members_df: DataFrame) -> float:
    """Return the fraction of intra-community edges minus the fraction expected by chance."""
    is_user = col("member_type") == "user"
    community_stats_df = members_df.groupBy("community_id").agg(
        F.sum(when(is_user, col("links_inside"))).alias("inside"),
        F.sum(when(is_user, col("links"))).cast("double").alias("from_users"),
        F.sum(when(~is_user, col("links"))).alias("from_feeds"),
    )
    num_internal_edges, degree_product_sum, num_edges = community_stats_df.selectExpr(
        "sum(inside)", "sum(from_users * from_feeds)", "sum(from_users)"
    ).first()
    return (
        num_internal_edges / num_edges - degree_product_sum / num_edges**2
        if num_edges
        else 0.0
    )


def _build_member_rows(
    nodes_df: DataFrame, internal_edges_df: DataFrame, member_type: str
) -> DataFrame:
    join_key = nodes_df.columns[0]
    internal_degrees_df = internal_edges_df.groupBy(join_key).agg(
        count("*").alias("links_inside")
    )
    members_df = nodes_df.join(internal_degrees_df, join_key, "left").fillna(
        {"links_inside": 0}
    )
    return members_df.withColumn("member_type", lit(member_type))


def run_reading_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users and the feeds they follow into communities of shared interest."""
    return reading_communities(read_table(spark, data_dir, "feeds"))
