"""Lookups shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from feedlens.functions.text import normalize_category, has_text


def feed_owners(feeds: DataFrame) -> DataFrame:
    """Return feed_id and user_id for feeds with an owner, whether or not the account exists."""
    return feeds.where(isnotnull("user_id")).select(
        col("id").alias("feed_id"), "user_id"
    )


def get_feed_addresses(feeds: DataFrame) -> DataFrame:
    """Return feed_id and feed_url for feeds with a non-empty URL."""
    return feeds.where(has_text("feed_url")).select(
        col("id").alias("feed_id"), "feed_url"
    )


def with_owner(df: DataFrame, feeds: DataFrame, how: str = "inner") -> DataFrame:
    """Add the user_id of each row's feed. The default inner join drops rows with no owner."""
    return df.join(feed_owners(feeds), "feed_id", how)


def get_labelled_feeds(feeds: DataFrame, categories: DataFrame) -> DataFrame:
    """Return all feeds with id renamed to feed_id and a nullable category `label` added."""
    labels = categories.select(
        col("id").alias("category_id"), normalize_category("title").alias("label")
    )
    return feeds.withColumnRenamed("id", "feed_id").join(labels, "category_id", "left")


def get_timestamped_stars(entries: DataFrame) -> DataFrame:
    """Return starred entries with a non-null `changed_at`, the best proxy for the star time."""
    return entries.where(col("starred") & isnotnull("changed_at"))
