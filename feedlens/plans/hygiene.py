"""Data quality checks for broken icons, duplicate subscriptions and duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    sha2,
    sort_array,
    substring_index,
    trim,
    when,
)

from feedlens.functions.icons import detect_image_type
from feedlens.functions.text import has_text, normalize_url
from feedlens.operators.joins import join_group_aggregates, semi_join
from feedlens.sources.tables import read_table, read_tables


def icon_audit(icons: DataFrame, feed_icons: DataFrame, feeds: DataFrame) -> DataFrame:
    """Validate each icon's declared MIME type, identify duplicates and count its feeds.

    `status` is 'empty', 'unknown' (unrecognized image format), 'wrong_type' or 'ok'.
    `first_icon_id` is the lowest ID with identical content, matched by SHA-256 to avoid shuffling
    image bytes. `feed_count` excludes links from feeds that don't exist.
    """
    size = coalesce(length("content"), lit(0)).cast("long")
    icon_metadata = icons.select(
        col("id").alias("icon_id"),
        size.alias("size_bytes"),
        detect_image_type("content").alias("detected_type"),
        lower(trim(substring_index("mime_type", ";", 1))).alias("declared_type"),
        when(size > 0, sha2("content", 256)).alias("digest"),
    )
    status = (
        when(col("size_bytes") == 0, "empty")
        .when(isnull("detected_type"), "unknown")
        .when(col("declared_type") == col("detected_type"), "ok")
        .otherwise("wrong_type")
    )
    canonical_icons = (
        icon_metadata.where("size_bytes > 0")
        .groupBy("digest")
        .agg(F.min("icon_id").alias("first_icon_id"))
    )
    feed_counts = (
        semi_join(feed_icons, "feed_id", feeds, "id")
        .groupBy("icon_id")
        .agg(count("*").alias("feed_count"))
    )
    return (
        join_group_aggregates(
            icon_metadata.withColumn("status", status),
            canonical_icons,
            ["digest"],
            "left",
        )
        .join(feed_counts, "icon_id", "left")
        .fillna({"feed_count": 0})
        .drop("declared_type", "digest")
    )


def duplicate_subscriptions(feeds: DataFrame) -> DataFrame:
    """Find normalized feed URLs that a user subscribes to more than once.

    Each row lists the group's feed IDs, which are needed for deduplication.
    """
    url_variants = (
        feeds.withColumn("address", normalize_url("feed_url"))
        .dropna(subset=["user_id", "address"])
        .groupBy("user_id", "address", "feed_url")
        .agg(collect_list("id").alias("ids"))
    )
    return (
        url_variants.groupBy("user_id", "address")
        .agg(
            sort_array(flatten(collect_list("ids"))).alias("feed_ids"),
            F.min(array_min("ids")).alias("keep_feed_id"),
            count("*").alias("spellings"),
        )
        .where(F.size("feed_ids") > 1)
    )


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Find duplicate entries by feed and URL. Each copy can be starred and listed separately.

    `keep_entry_id` is the lowest starred ID, or else the lowest ID, so deduplication keeps stars.
    """
    first_starred_id = F.min(when(col("starred"), col("id")))
    return (
        entries.where(isnotnull("feed_id") & has_text("url"))
        .groupBy("feed_id", "url")
        .agg(
            count("*").alias("copies"),
            count_if("starred").alias("starred_copies"),
            coalesce(first_starred_id, F.min("id")).alias("keep_entry_id"),
        )
        .where("copies > 1")
    )


def run_icon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find icons that are invalid, have the wrong MIME type or are duplicated."""
    return icon_audit(*read_tables(spark, data_dir, "icons", "feed_icons", "feeds"))


def run_duplicate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who subscribe to the same feed more than once."""
    return duplicate_subscriptions(read_table(spark, data_dir, "feeds"))


def run_duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles stored more than once in the same feed."""
    return duplicate_entries(read_table(spark, data_dir, "entries"))
