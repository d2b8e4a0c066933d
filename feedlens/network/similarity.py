"""User similarity, and the feed suggestions and reader circles derived from it."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, when

from feedlens.network.minhash import find_approx_similar_pairs
from feedlens.network.prefix_filter import (
    SuffixGraph,
    build_suffix_graph,
    find_spanning_pairs,
    find_similar_pairs,
)
from feedlens.network.shelves import MIN_SHARED_ADDRESSES, Shelves
from feedlens.operators.blocks import blocked_join
from feedlens.operators.components import connected_components
from feedlens.operators.groups import GroupSpec
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.ranking import top_n_per_group
from feedlens.sources.tables import read_table
from feedlens.storage.scratch import materialize

# Minimum Jaccard similarity between two users' shelves.
STRICT_THRESHOLD = Fraction(1, 2)
LOOSE_THRESHOLD = Fraction(3, 10)


def similar_readers(
    feeds: DataFrame, threshold: Fraction = STRICT_THRESHOLD
) -> DataFrame:
    """Return all pairs of users who share at least three addresses and meet `threshold`."""
    shelves = Shelves.of(feeds)
    return shelves.user_pairs(find_similar_pairs(shelves, threshold))


def loosely_similar_readers(
    feeds: DataFrame, threshold: Fraction = LOOSE_THRESHOLD
) -> DataFrame:
    """Approximate `similar_readers` at a low threshold, with high recall. Never misses identical shelves."""
    shelves = Shelves.of(feeds)
    return shelves.user_pairs(find_approx_similar_pairs(shelves, threshold))


def feed_suggestions(feeds: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend to each user the addresses they don't follow that the most neighbours do.

    Neighbours are the user's matches in `similar_readers`, and `via_user_id` is the minimum id
    among those who follow the address. Ties are broken by total followers. User pairs are never
    materialized: addresses are counted and ranked once per suffix group (`tail`), and each shelf
    merges the top candidates of its groups.
    """
    shelves = Shelves.of(feeds)
    suffix_graph = build_suffix_graph(shelves, STRICT_THRESHOLD)
    order = [desc("neighbours"), desc("followers"), "feed_url"]
    suffix_candidates = materialize(
        _suggestion_candidates(shelves, suffix_graph).join(
            shelves.graph.addresses, "address"
        )
    )
    ranked = GroupSpec.measured(suffix_candidates, "tail").numbered(
        suffix_candidates, order, "place"
    )
    top_per_suffix = ranked.where(col("place") <= col("size") + limit)
    candidates = (
        join_group_aggregates(
            suffix_graph.members.select("tail", "shelf"), top_per_suffix, ["tail"]
        )
        .groupBy("shelf", "address", "feed_url", "followers")
        .agg(
            F.max("neighbours").alias("neighbours"),
            F.min("via_user_id").alias("via_user_id"),
        )
        .join(shelves.contents, ["shelf", "address"], "left_anti")
    )
    top_per_shelf = top_n_per_group(candidates, ["shelf"], order, limit)
    return join_group_aggregates(shelves.owners, top_per_shelf, ["shelf"]).select(
        "user_id", "position", "feed_url", "neighbours", "followers", "via_user_id"
    )


def _suggestion_candidates(shelves: Shelves, suffix_graph: SuffixGraph) -> DataFrame:
    """Return the addresses of each suffix's linked groups, with cumulative neighbour counts.

    Counts cover the suffix and all its shorter suffixes, so a shelf's longest suffix that has an
    address as a candidate carries the full count.
    """
    aggregates = F.sum("neighbours").alias("neighbours"), F.min("via_user_id").alias(
        "via_user_id"
    )
    shelf_users = shelves.comparable.selectExpr(
        "shelf", "copies as neighbours", "shelf as via_user_id"
    )
    member_addresses = suffix_graph.members.join(shelf_users, "shelf").join(
        shelves.contents, "shelf"
    )
    outgoing_counts = member_addresses.groupBy(
        col("tail").alias("other"), "address"
    ).agg(*aggregates)
    propagated = blocked_join(
        materialize(outgoing_counts), suffix_graph.links, ["other"]
    )
    incoming_counts = materialize(
        propagated.groupBy("tail", "address").agg(*aggregates)
    )

    other_suffixes = suffix_graph.members.selectExpr(
        "shelf", "tail as shorter", "left as shorter_left"
    )
    suffix_pairs = suffix_graph.members.where("shelf = tail.shelf").join(
        other_suffixes, "shelf"
    )
    return (
        incoming_counts.select("tail", "address")
        .join(suffix_pairs.where("shorter_left <= left"), "tail")
        .join(
            incoming_counts.withColumnRenamed("tail", "shorter"), ["shorter", "address"]
        )
        .groupBy("tail", "size", "address")
        .agg(*aggregates)
    )


def reader_circles(feeds: DataFrame) -> DataFrame:
    """Assign each user to a circle: their connected component in the similarity graph."""
    shelves = Shelves.of(feeds)
    components = connected_components(
        find_spanning_pairs(shelves, STRICT_THRESHOLD).select("shelf_b", "shelf_a")
    )
    fallback_id = when(col("size") >= MIN_SHARED_ADDRESSES, col("shelf")).otherwise(
        col("user_id")
    )
    members = shelves.owners.join(
        components.toDF("shelf", "component"), "shelf", "left"
    ).select("user_id", coalesce("component", fallback_id).alias("circle_id"))
    sizes = members.groupBy("circle_id").agg(count("*").alias("circle_size"))
    return join_group_aggregates(members, sizes, ["circle_id"])


def run_similar_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of users whose shelves have a Jaccard similarity of at least 0.5."""
    return similar_readers(read_table(spark, data_dir, "feeds"))


def run_approx_similar_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find most pairs of users whose shelves have a Jaccard similarity of at least 0.3."""
    return loosely_similar_readers(read_table(spark, data_dir, "feeds"))


def run_feed_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend feeds to each user based on what similar users follow."""
    return feed_suggestions(read_table(spark, data_dir, "feeds"))


def run_reader_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into circles by shelf similarity."""
    return reader_circles(read_table(spark, data_dir, "feeds"))
