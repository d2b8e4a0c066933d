"""Popularity reports for feeds, categories and authors, based on followers and stars."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
)

from feedlens import defaults
from feedlens.functions.text import normalize_author, has_text, null_if_empty
from feedlens.functions.times import timestamp_literal
from feedlens.operators.ranking import rank_by_count, top_n_per_group
from feedlens.plans.lookups import get_feed_addresses, get_labelled_feeds, with_owner
from feedlens.plans.reader import count_stars_per_feed
from feedlens.sources.tables import read_tables

BASELINE_WEEKS = 4


def popular_feeds(feeds: DataFrame, entries: DataFrame) -> DataFrame:
    """Rank feed URLs by follower count, with their title, subscription count and star count.

    URLs are matched exactly. `followers` counts distinct users and `subscriptions` counts feeds.
    Users can rename a feed, so `title` is the most common one, with ties broken lexicographically.
    """
    feeds_with_url = feeds.where(has_text("feed_url")).withColumnRenamed(
        "id", "feed_id"
    )
    counts = (
        feeds_with_url.join(count_stars_per_feed(entries), "feed_id", "left")
        .groupBy("feed_url")
        .agg(
            count_distinct("user_id").alias("followers"),
            count("*").alias("subscriptions"),
            coalesce(F.sum("stars"), lit(0)).alias("stars"),
        )
    )
    most_common_titles = (
        feeds_with_url.where(has_text("title"))
        .groupBy("feed_url", "title")
        .agg((-count("*")).alias("rarity"))
        .groupBy("feed_url")
        .agg(F.min(struct("rarity", "title")).getField("title").alias("title"))
    )
    ranked = rank_by_count(counts, "followers", "popularity_rank")
    with_titles = ranked.join(most_common_titles, "feed_url", "left")
    return with_titles.select("feed_url", "title", *ranked.columns[1:])


def category_directory(
    feeds: DataFrame, categories: DataFrame, limit: int = 10, min_users: int = 2
) -> DataFrame:
    """Return the most common feed URLs for each category label with at least `min_users` users.

    `filers` and `label_users` count distinct users, so duplicate subscriptions don't affect the
    ranking. Ties are broken by URL. Feeds with no owner, label or URL are ignored.
    """
    label_assignments = (
        get_labelled_feeds(feeds.where(has_text("feed_url")), categories)
        .select("label", "feed_url", "user_id")
        .dropna()
        .distinct()
    )
    label_user_counts = label_assignments.groupBy("label").agg(
        count_distinct("user_id").alias("label_users")
    )
    feed_user_counts = label_assignments.groupBy("label", "feed_url").agg(
        count("*").alias("filers")
    )
    return (
        top_n_per_group(
            feed_user_counts, ["label"], [desc("filers"), "feed_url"], limit
        )
        .join(label_user_counts.where(col("label_users") >= min_users), "label")
        .select("label", "position", "feed_url", "filers", "label_users")
    )


def top_authors(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rank authors with at least one star by the number of distinct users who starred them.

    Bylines are normalized for case and whitespace; a joint byline counts as one author. `articles`
    counts distinct URLs, starred or not. Entries whose feed has no owner are ignored.
    """
    authored_entries = entries.withColumn("author", normalize_author("author")).where(
        isnotnull("author")
    )
    star_counts = (
        with_owner(authored_entries.where("starred"), feeds)
        .groupBy("author")
        .agg(count("*").alias("stars"), count_distinct("user_id").alias("starrers"))
    )
    article_counts = (
        with_owner(authored_entries, feeds)
        .groupBy("author")
        .agg(count_distinct(null_if_empty(col("url"))).alias("articles"))
    )
    ranked = rank_by_count(star_counts, "starrers", "author_rank").join(
        article_counts, "author"
    )
    return ranked.select("author", "stars", "starrers", "articles", "author_rank")


def trending_feeds(entries: DataFrame, feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each feed URL's stars in the week before `as_of` with its prior weekly mean.

    The star time is the entry's `changed_at`, and both windows are end-exclusive. `growth` uses
    add-one smoothing, so a zero baseline doesn't produce infinite growth.
    """
    changed_at = col("changed_at")
    baseline_start = as_of - timedelta(weeks=1 + BASELINE_WEEKS)
    is_recent = changed_at >= timestamp_literal(as_of - timedelta(weeks=1))
    per_feed = (
        entries.where(
            col("starred")
            & (changed_at >= timestamp_literal(baseline_start))
            & (changed_at < timestamp_literal(as_of))
        )
        .groupBy("feed_id")
        .agg(count_if(is_recent).alias("recent"), count_if(~is_recent).alias("earlier"))
    )
    growth = (col("recent_stars") + 1) / (col("earlier_stars") / BASELINE_WEEKS + 1)
    return (
        per_feed.join(get_feed_addresses(feeds), "feed_id")
        .groupBy("feed_url")
        .agg(
            F.sum("recent").alias("recent_stars"),
            F.sum("earlier").alias("earlier_stars"),
        )
        .withColumn("growth", growth)
    )


def run_popular_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all feed URLs by follower count."""
    return popular_feeds(*read_tables(spark, data_dir, "feeds", "entries"))


def run_category_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all users' categories into one directory of popular feeds."""
    return category_directory(*read_tables(spark, data_dir, "feeds", "categories"))


def run_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by how many users star them."""
    return top_authors(*read_tables(spark, data_dir, "entries", "feeds"))


def run_trending_feeds(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.READING_AS_OF
) -> DataFrame:
    """Compare each feed's stars in the last week with the preceding weeks."""
    return trending_feeds(*read_tables(spark, data_dir, "entries", "feeds"), as_of)
