"""Top-N related feeds for each address, by Jaccard similarity of their follower sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from feedlens.network.follows import (
    FollowGraph,
    follows,
    max_small_shelf_size,
    set_fingerprint,
    with_shelf_size,
)
from feedlens.operators.blocks import blocked_join, blocked_self_join, add_column_suffix
from feedlens.operators.components import symmetrize_edges
from feedlens.operators.ranking import top_n_per_group
from feedlens.sources.tables import read_table
from feedlens.storage.scratch import materialize, materialize_with_metrics

MIN_SHARED_FOLLOWERS = 2
PAIR_COLUMNS = ["address_a", "address_b"]


def find_related_addresses(graph: FollowGraph, limit: int) -> DataFrame:
    """Find each address's exact top `limit` similar addresses with at least two shared followers.

    Returns address, feed_url and followers suffixed '_a' and '_b', shared, similarity and position.
    Only shelves of bounded size are expanded into pairs, so the work is linear in the number of
    follows. The few large shelves are handled by `_add_large_shelf_overlaps`.
    """
    max_size = max_small_shelf_size(graph.table.sparkSession)
    addresses = graph.addresses.where(col("followers") >= MIN_SHARED_FOLLOWERS)
    edges, metrics = materialize_with_metrics(
        with_shelf_size(
            graph.edges.where(col("followers") >= MIN_SHARED_FOLLOWERS).drop(
                "followers"
            )
        ),
        on_huge_shelves=count_if(col("size") > max_size),
    )
    pair_counts = (
        blocked_self_join(
            edges.where(col("size") <= max_size).drop("size"), ["user_id"]
        )
        .where("address_a < address_b")
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )
    pairs = symmetrize_edges(pair_counts, *PAIR_COLUMNS)
    if metrics["on_huge_shelves"]:
        pairs = _add_large_shelf_overlaps(
            pairs, edges.where(col("size") > max_size), addresses, limit
        )

    union_size = col("followers_a") + col("followers_b") - col("shared")
    scored = (
        pairs.where(col("shared") >= MIN_SHARED_FOLLOWERS)
        .join(add_column_suffix(addresses, "_a"), "address_a")
        .join(add_column_suffix(addresses, "_b"), "address_b")
        .withColumn("similarity", col("shared") / union_size)
    )
    order = [desc("similarity"), desc("shared"), "feed_url_b"]
    return top_n_per_group(scored, ["address_a"], order, limit)


def related_feeds(feeds: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` feeds with the most similar follower sets for each feed URL.

    `similarity` is the Jaccard index of the two follower sets, which must share at least two
    users. Ties are broken by more `shared` followers, then by URL.
    """
    return find_related_addresses(FollowGraph.of(follows(feeds)), limit).select(
        col("feed_url_a").alias("feed_url"),
        "position",
        col("feed_url_b").alias("related_url"),
        "shared",
        "similarity",
    )


def _add_large_shelf_overlaps(
    pairs: DataFrame, large_shelf_edges: DataFrame, addresses: DataFrame, limit: int
) -> DataFrame:
    """Add large shelves to the pair counts, including pairs that occur only on large shelves.

    Addresses on the same set of large shelves form an equivalence *class*, and overlaps are counted
    between classes. For pairs that occur on no small shelf, the members of a class differ only in
    follower count, so only the `limit` + 1 least followed can appear in any top-N list.

    A class's largest shelf is excluded from the self-join: two classes that share two shelves also
    share one that is the largest of neither. It is looked up afterwards to complete the count.
    """
    classes = materialize(
        large_shelf_edges.groupBy("address").agg(
            set_fingerprint("user_id").alias("class"),
            F.max(struct("size", "user_id")).alias("largest"),
        )
    )
    class_followers = materialize(
        large_shelf_edges.join(classes, "address")
        .select(
            "class", "user_id", expr("user_id = largest.user_id").alias("is_largest")
        )
        .distinct()
    )
    overlaps = materialize(
        blocked_self_join(
            class_followers.where("not is_largest").drop("is_largest"), ["user_id"]
        )
        .groupBy("class_a", "class_b")
        .agg(count("*").alias("overlap"))
    )
    members = classes.select("class", "address")
    by_followers = ["followers", "feed_url"]
    least_followed = top_n_per_group(
        members.join(addresses, "address"), ["class"], by_followers, limit + 1
    )
    class_candidates = overlaps.join(
        add_column_suffix(least_followed, "_b"), "class_b"
    ).select("class_a", "address_b")
    extra_pairs = blocked_join(
        add_column_suffix(members, "_a"), materialize(class_candidates), ["class_a"]
    )
    candidates = (
        pairs.union(
            extra_pairs.where("address_a != address_b").select(*PAIR_COLUMNS, lit(0))
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )

    a_has_lower_max = col("largest_a") <= col("largest_b")
    excluded_shelf_keys = {
        "user_id": least("largest_a", "largest_b").getField("user_id"),
        "class": when(a_has_lower_max, col("class_b")).when(
            ~a_has_lower_max, col("class_a")
        ),
    }
    large_shelf_overlap = coalesce("overlap", lit(0)) + isnotnull("is_largest").cast(
        "long"
    )
    return (
        candidates.join(add_column_suffix(classes, "_a"), "address_a", "left")
        .join(add_column_suffix(classes, "_b"), "address_b", "left")
        .join(overlaps, ["class_a", "class_b"], "left")
        .withColumns(excluded_shelf_keys)
        .join(class_followers, ["class", "user_id"], "left")
        .select(*PAIR_COLUMNS, (col("shared") + large_shelf_overlap).alias("shared"))
    )


def run_related_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most related feeds for each feed URL, by follower overlap."""
    return related_feeds(read_table(spark, data_dir, "feeds"))
