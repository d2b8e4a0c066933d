"""Frequent itemset mining: pairs and triples of feeds that many users follow together."""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_sort, coalesce, col, count, desc, lit

from feedlens.network.follows import (
    FollowGraph,
    find_common_followers,
    follows,
    max_small_shelf_size,
    with_shelf_size,
)
from feedlens.operators.blocks import blocked_join, blocked_self_join, add_column_suffix
from feedlens.sources.tables import read_table
from feedlens.storage.scratch import materialize

MAX_EXCLUDED_SHELVES = 100

# The addresses in an itemset are always ordered from least to most followed.
PAIR_COLUMNS = ["address_a", "address_b"]
TRIPLE_COLUMNS = [*PAIR_COLUMNS, "address_c"]


def feed_bundles(
    feeds: DataFrame, min_followers: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find all frequent pairs and triples of feeds.

    An itemset is frequent if at least `min_followers` users, and at least 1 / `support_divisor` of
    all users, follow it. `lift` is the ratio of its observed support to that expected under
    independence. Uses Apriori (Agrawal and Srikant, 1994): pairs are built only from frequent
    addresses, and triples only from three frequent pairs.
    """
    graph = FollowGraph.of(follows(feeds))
    num_users = graph.edges.select("user_id").distinct().count()
    min_support = max(min_followers, ceil(num_users / support_divisor))
    is_frequent = col("followers") >= min_support

    def find_frequent_itemsets(df: DataFrame, item_columns: list[str]) -> DataFrame:
        return (
            df.groupBy(*item_columns)
            .agg(count("*").alias("followers"))
            .where(is_frequent)
        )

    edges_df = materialize(with_shelf_size(graph.edges.where(is_frequent)))
    user_pairs_df = materialize(_candidate_pairs_by_user(edges_df, min_support))
    pairs_df = materialize(find_frequent_itemsets(user_pairs_df, PAIR_COLUMNS))
    triples_df = find_frequent_itemsets(
        _candidate_triples_by_user(
            edges_df, user_pairs_df, pairs_df.select(*PAIR_COLUMNS)
        ),
        TRIPLE_COLUMNS,
    )
    bundles_df = pairs_df.unionByName(triples_df, allowMissingColumns=True)

    lift = col("followers") / num_users
    for suffix in ("_a", "_b", "_c"):
        addresses_df = add_column_suffix(graph.addresses.where(is_frequent), suffix)
        bundles_df = bundles_df.join(addresses_df, f"address{suffix}", "left")
        lift /= coalesce(col(f"followers{suffix}") / num_users, lit(1.0))
    urls = array_sort(array("feed_url_a", "feed_url_b", "feed_url_c"))
    url_columns = (urls[index].alias(f"url_{index + 1}") for index in range(3))
    return bundles_df.select(*url_columns, "followers", lift.alias("lift"))


def _candidate_pairs_by_user(edges_df: DataFrame, min_support: int) -> DataFrame:
    """Return one row per candidate pair and follower, with the user_id and follow count (`size`).

    The highest-degree users, fewer than `min_support` of them, are excluded from the self-join.
    They can't make a pair frequent on their own, so they are only checked against the candidate
    pairs generated from other users.
    """
    high_degree_df = edges_df.where(
        col("size") > max_small_shelf_size(edges_df.sparkSession)
    )
    ranked_users_df = (
        high_degree_df.select("user_id", "size")
        .distinct()
        .orderBy(desc("size"), "user_id")
    )
    excluded_users = ranked_users_df.take(min(min_support - 1, MAX_EXCLUDED_SHELVES))
    is_excluded = col("user_id").isin([row.user_id for row in excluded_users])

    joined_df = blocked_self_join(edges_df.where(~is_excluded), ["user_id", "size"])
    user_pairs_df = joined_df.where(
        _frequency_sort_key("_a") < _frequency_sort_key("_b")
    ).select(*PAIR_COLUMNS, "user_id", "size")
    pair_counts_df = user_pairs_df.groupBy(*PAIR_COLUMNS).count()
    candidates_df = materialize(
        pair_counts_df.where(col("count") + len(excluded_users) >= min_support).drop(
            "count"
        )
    )
    user_pairs_df = user_pairs_df.join(candidates_df, PAIR_COLUMNS, "left_semi")
    if not excluded_users:
        return user_pairs_df
    return user_pairs_df.union(
        find_common_followers(candidates_df, edges_df.where(is_excluded)).select(
            *user_pairs_df.columns
        )
    )


def _candidate_triples_by_user(
    edges_df: DataFrame, user_pairs_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Return one row per follower of each triple whose three pairs are all in `pairs_df`.

    Triples are enumerated only for low-degree users. Other users are checked against the
    candidates that extend one of their pairs, so their cost is bounded by the candidate count.
    """
    closing_pairs_df = pairs_df.toDF(*TRIPLE_COLUMNS[1:])
    candidates_df = materialize(
        _join_pairs_on_rarest(pairs_df).join(
            closing_pairs_df, TRIPLE_COLUMNS[1:], "left_semi"
        )
    )
    is_low_degree = col("size") <= isqrt(max_small_shelf_size(edges_df.sparkSession))
    enumerated_df = _join_pairs_on_rarest(
        user_pairs_df.where(is_low_degree), "user_id"
    ).join(candidates_df, TRIPLE_COLUMNS, "left_semi")
    extended_pairs_df = blocked_join(
        user_pairs_df.where(~is_low_degree), candidates_df, PAIR_COLUMNS
    )
    edges_c_df = edges_df.select("user_id", col("address").alias("address_c"))
    matched_df = extended_pairs_df.join(
        edges_c_df, ["user_id", "address_c"], "left_semi"
    )
    return enumerated_df.select(*TRIPLE_COLUMNS).union(
        matched_df.select(*TRIPLE_COLUMNS)
    )


def _join_pairs_on_rarest(pairs_df: DataFrame, *keys: str) -> DataFrame:
    """Build triples by self-joining pairs on their less-followed address, which limits fan-out."""
    pairs_df = pairs_df.select(*keys, *PAIR_COLUMNS)
    right_df = pairs_df.withColumnRenamed("address_b", "address_c")
    return blocked_join(pairs_df, right_df, [*keys, "address_a"]).where(
        "address_b != address_c"
    )


def _frequency_sort_key(suffix: str) -> Column:
    return array(f"followers{suffix}", f"address{suffix}")


def run_feed_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs and triples of feeds that many users follow together."""
    return feed_bundles(read_table(spark, data_dir, "feeds"))
