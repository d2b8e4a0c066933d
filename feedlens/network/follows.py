"""The bipartite graph of users and the feed URLs they follow."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnotnull, lit, struct, xxhash64

from feedlens.functions.text import has_text
from feedlens.operators.blocks import blocked_join
from feedlens.operators.groups import max_group_rows
from feedlens.operators.joins import join_group_aggregates
from feedlens.storage.scratch import materialize


def follows(feeds: DataFrame) -> DataFrame:
    """Deduplicate feeds by user_id and exact feed_url, keeping the highest id as `feed_id`."""
    valid_df = feeds.where(isnotnull("user_id") & has_text("feed_url"))
    return valid_df.groupBy("user_id", "feed_url").agg(F.max("id").alias("feed_id"))


def set_fingerprint(column_name: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit fingerprint without collecting it."""
    hashes = (
        bit_xor(xxhash64(lit(salt), column_name)).alias(salt)
        for salt in ("high", "low")
    )
    return struct(*hashes)


@dataclass(frozen=True)
class FollowGraph:
    """A materialized edge table of user_id, feed_id, feed_url, address and followers.

    `address` is a numeric surrogate key that replaces feed_url in shuffles. It is the URL's lowest
    feed_id in this table.
    """

    table: DataFrame

    @classmethod
    def of(cls, follows_df: DataFrame) -> FollowGraph:
        """Build the graph from rows returned by `follows`."""
        addresses_df = follows_df.groupBy("feed_url").agg(
            F.min("feed_id").alias("address"), count("*").alias("followers")
        )
        return cls(
            materialize(join_group_aggregates(follows_df, addresses_df, ["feed_url"]))
        )

    @property
    def edges(self) -> DataFrame:
        """One row per follow: user_id, address and the address's follower count."""
        return self.table.select("user_id", "address", "followers")

    @property
    def addresses(self) -> DataFrame:
        """One row per address: address, feed_url and follower count."""
        return self.table.where("feed_id = address").select(
            "address", "feed_url", "followers"
        )


def shelf_sizes(edges_df: DataFrame) -> DataFrame:
    """Return each user_id with its degree (number of edges) as `size`."""
    return edges_df.groupBy("user_id").agg(count("*").alias("size"))


def with_shelf_size(edges_df: DataFrame) -> DataFrame:
    """Add the user's degree to each edge as `size`."""
    return join_group_aggregates(edges_df, shelf_sizes(edges_df), ["user_id"])


def max_small_shelf_size(spark: SparkSession) -> int:
    """Return the maximum user degree that is safe to collect into one row or to self-join."""
    return isqrt(5 * max_group_rows(spark))


def find_common_followers(pairs_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Join each (address_a, address_b) pair to the edge of every user who follows both.

    For high-degree users, looking up known pairs is far cheaper than enumerating all their pairs.
    """
    followers_a_df = blocked_join(
        pairs_df, edges_df.withColumnRenamed("address", "address_a"), ["address_a"]
    )
    followers_b_df = edges_df.select("user_id", col("address").alias("address_b"))
    return followers_a_df.join(followers_b_df, ["user_id", "address_b"], "left_semi")
