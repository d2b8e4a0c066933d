"""Reports on articles that several users receive: shared, missed and early stars.

An article is identified by a non-empty URL. A user's duplicate entries for an article count once.
Entries whose feed has no owner are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, min_by

from feedlens.functions.text import has_text
from feedlens.operators.groups import GroupSpec, total
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.ranking import top_n_per_group
from feedlens.plans.lookups import get_timestamped_stars, with_owner
from feedlens.sources.tables import read_tables
from feedlens.storage.scratch import materialize


def get_user_articles(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return entries that have a non-empty URL and a feed owner, adding the owner's user_id."""
    return with_owner(entries.where(has_text("url")), feeds)


def shared_stars(
    entries: DataFrame, feeds: DataFrame, min_starrers: int = 2
) -> DataFrame:
    """Return articles starred by at least `min_starrers` users, with the starrer/receiver ratio.

    `title` comes from the starred entry with the lowest ID. `first_changed_at` and
    `last_changed_at` are the earliest and latest change times of the starred entries.
    """
    shared_articles = materialize(
        get_user_articles(entries.where("starred"), feeds)
        .groupBy("url")
        .agg(
            min_by("title", "id").alias("title"),
            count_distinct("user_id").alias("starrers"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
        .where(col("starrers") >= min_starrers)
    )
    received_entries = get_user_articles(
        join_group_aggregates(entries, shared_articles, ["url"], "left_semi"), feeds
    )
    receiver_counts = received_entries.groupBy("url").agg(
        count_distinct("user_id").alias("receivers")
    )
    return shared_articles.join(receiver_counts, "url").select(
        "url",
        "title",
        "starrers",
        "receivers",
        (col("starrers") / col("receivers")).alias("star_share"),
        "first_changed_at",
        "last_changed_at",
    )


def missed_stars(entries: DataFrame, feeds: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most starred articles that each user received but didn't star.

    `entry_id` is the user's highest entry ID for the article and breaks ties, highest first.
    Titles are joined after the top-N selection to keep them out of the earlier shuffles.
    """
    starrers = count_distinct("user_id").alias("starrers")
    starrer_counts = (
        get_user_articles(entries.where("starred"), feeds).groupBy("url").agg(starrers)
    )
    missed_articles = (
        get_user_articles(
            join_group_aggregates(entries, starrer_counts, ["url"]), feeds
        )
        .groupBy("user_id", "url", "starrers")
        .agg(F.max("id").alias("entry_id"), count_if("starred").alias("own_stars"))
        .where("own_stars = 0")
    )
    top_articles = top_n_per_group(
        missed_articles, ["user_id"], [desc("starrers"), desc("entry_id")], limit
    )
    with_titles = top_articles.join(
        entries.select(col("id").alias("entry_id"), "title"), "entry_id"
    )
    return with_titles.select(
        "user_id", "position", "url", "entry_id", "title", "starrers"
    )


def early_starrers(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count each user's starred articles, how many are shared, and how often the user was first.

    Only a user's earliest star of an article counts, and users who tie for first all count as
    first. `later_stars` sums the users who starred the same article strictly later. It uses a
    running count over each article's distinct star times, avoiding a pairwise join of users.
    """
    stars = get_timestamped_stars(entries)
    first_star_time = F.min("changed_at").alias("at")
    user_star_times = (
        get_user_articles(stars, feeds).groupBy("url", "user_id").agg(first_star_time)
    )
    counts_by_time = user_star_times.groupBy("url", "at").agg(count("*").alias("tied"))
    starrer_counts = counts_by_time.groupBy("url").agg(F.sum("tied").alias("starrers"))
    by_article = GroupSpec.measured(stars.where(has_text("url")), "url")
    running_counts = join_group_aggregates(
        by_article.before(counts_by_time, [desc("at")], later=total("tied")),
        starrer_counts,
        ["url"],
    )
    is_shared = col("starrers") > 1
    is_first = col("later") + col("tied") == col("starrers")
    return (
        join_group_aggregates(user_star_times, running_counts, ["url", "at"])
        .groupBy("user_id")
        .agg(
            count("*").alias("articles"),
            count_if(is_shared).alias("shared_articles"),
            count_if(is_shared & is_first).alias("firsts"),
            F.sum("later").alias("later_stars"),
        )
    )


def run_shared_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles that at least two users starred."""
    return shared_stars(*read_tables(spark, data_dir, "entries", "feeds"))


def run_missed_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top articles in each user's feeds that only other users starred."""
    return missed_stars(*read_tables(spark, data_dir, "entries", "feeds"))


def run_early_starrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who star articles before others do."""
    return early_starrers(*read_tables(spark, data_dir, "entries", "feeds"))
