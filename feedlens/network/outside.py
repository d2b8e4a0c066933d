"""Feeds followed by other reading groups, based on their public dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from feedlens.functions.text import normalize_url
from feedlens.sources.dumps import dump_subscriptions, parse_dumps
from feedlens.sources.tables import read_tables
from feedlens.storage.scratch import materialize


def outside_feeds(subscriptions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count groups, readers and followers per normalized URL in other groups' `subscriptions`.

    `followers` counts the local users in `feeds`. A URL with many groups and no followers is one
    that this group has yet to discover; `feed_url` is an unnormalized URL to subscribe with.
    """
    address = normalize_url("feed_url").alias("address")
    external_counts = (
        subscriptions.groupBy(address, "site")
        .agg(
            count_distinct("user_key").alias("readers"),
            F.min("feed_url").alias("feed_url"),
        )
        .groupBy("address")
        .agg(
            F.min("feed_url").alias("feed_url"),
            count("*").alias("groups"),
            F.sum("readers").alias("readers"),
        )
        .dropna(subset="address")
    )
    local_counts = feeds.groupBy(address).agg(
        count_distinct("user_id").alias("followers")
    )
    return external_counts.join(local_counts, "address", "left").fillna(
        {"followers": 0}
    )


def run_outside_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feeds that other groups follow, with their local follower counts."""
    files, feeds = read_tables(spark, data_dir, "site_files", "feeds")
    return outside_feeds(dump_subscriptions(materialize(parse_dumps(files))), feeds)
