"""Resolve subscriptions to publications, and moved feeds to their final URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnull, least, max_by

from feedlens.functions.text import has_text, normalize_url
from feedlens.operators.chains import find_terminal_nodes
from feedlens.operators.components import connected_components
from feedlens.operators.groups import GroupSpec
from feedlens.operators.joins import join_group_aggregates
from feedlens.plans.history import feed_transitions
from feedlens.sources.tables import read_table, read_tables
from feedlens.storage.scratch import materialize

ADDRESS_COLUMNS = ("feed_url", "site_url")


def publication_identity(feeds: DataFrame) -> DataFrame:
    """Assign each feed to a publication: a connected component of feeds with equal feed or site URLs.

    A publication is identified by its minimum feed id. Instead of linking all feeds that share a
    URL pairwise, each feed adds one edge from the minimum feed id of its feed URL to that of its
    site URL. The graph therefore scales with distinct URLs rather than with subscriptions.
    """
    keyed_feeds = feeds.select(
        col("id").alias("feed_id"),
        "user_id",
        *(normalize_url(column).alias(column) for column in ADDRESS_COLUMNS),
    )
    min_id_lookups = [
        keyed_feeds.dropna(subset=column)
        .groupBy(column)
        .agg(F.min("feed_id").alias(f"by_{column}"))
        for column in ADDRESS_COLUMNS
    ]
    for column, lookup in zip(ADDRESS_COLUMNS, min_id_lookups):
        keyed_feeds = join_group_aggregates(keyed_feeds, lookup, [column], "left").drop(
            column
        )
    keyed_feeds = materialize(keyed_feeds)

    components = connected_components(keyed_feeds.select("by_feed_url", "by_site_url"))
    members = (
        keyed_feeds.withColumn("node", least("by_feed_url", "by_site_url", "feed_id"))
        .join(components, "node", "left")
        .select(
            "feed_id", coalesce("component", "node").alias("publication_id"), "user_id"
        )
    )
    follower_counts = members.groupBy("publication_id").agg(
        count_distinct("user_id").alias("followers")
    )
    return join_group_aggregates(
        members.drop("user_id"), follower_counts, ["publication_id"]
    )


def feed_moves(feeds: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest redirect target and the final URL for each URL that a feed moved from.

    `in_loop` flags URLs whose redirect chain leads into a cycle; their final_url and hops are null.
    """
    by_feed = GroupSpec.measured(changes, "feed_id")
    transitions = feed_transitions(feeds, changes, ["feed_url"], by_feed)
    redirects = materialize(
        transitions.where(has_text("before.feed_url") & has_text("after.feed_url"))
        .groupBy(col("before.feed_url").alias("feed_url"))
        .agg(max_by("after.feed_url", "step.change_id").alias("next_url"))
    )
    final_urls = find_terminal_nodes(redirects).toDF("feed_url", "final_url", "hops")
    return redirects.join(final_urls, "feed_url").withColumn(
        "in_loop", isnull("final_url")
    )


def run_publication_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify subscriptions that belong to the same publication."""
    return publication_identity(read_table(spark, data_dir, "feeds"))


def run_feed_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each moved feed to its current URL."""
    return feed_moves(*read_tables(spark, data_dir, "feeds", "feed_changes"))
