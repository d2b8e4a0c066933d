"""Core site reports on user subscriptions and starred entries.

Feeds and stars with dangling foreign keys are kept, with null lookup columns. A feed with two
icons produces two rows, and both count toward the top-N limits.
"Recent" depends on the report: highest id for feeds, latest change time for site-wide stars,
and latest publish time for per-user stars.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collate,
    count,
    desc,
    desc_nulls_first,
    length,
    lit,
    spark_partition_id,
)

from feedlens.functions.icons import data_uri
from feedlens.operators.joins import PushdownLookup, is_small, is_broadcast_enabled
from feedlens.operators.ranking import top_n, top_n_per_group
from feedlens.settings import BLANK_ICON, Limits, require_non_negative_int
from feedlens.sources.tables import SLICE_KEY, ReaderTables, read_table, read_tables
from feedlens.storage.scratch import materialize

# Output columns for each record type, in the order the site publishes them.
USER_FIELDS = ("user_id", "user_name", "feeds_count", "starred_count", "category_count")
FEED_FIELDS = (
    "user_id",
    "user_name",
    "feed_id",
    "feed_title",
    "feed_url",
    "site_url",
    "feed_category_id",
    "feed_category",
    "feed_icon",
    "feed_icon_mime",
)
STAR_FIELDS = (
    "user_id",
    "user_name",
    "feed_url",
    "feed_title",
    "feed_icon",
    "feed_icon_mime",
    "feed_category_id",
    "feed_category",
    "site_url",
    "entry_author",
    "entry_title",
    "entry_url",
    "entry_published_at",
    "entry_changed_at",
)
RANKED_STAR_FIELDS = (*STAR_FIELDS, "starred_order")

# Partition id column used to co-partition rows and icons for the icon join.
PARTITION_COLUMN = "_part"


def count_stars_per_feed(entries: DataFrame) -> DataFrame:
    """Count stars per feed_id. Aggregating before any join reduces a skewed feed to one row."""
    return entries.where("starred").groupBy("feed_id").agg(count("*").alias("stars"))


def aggregate_counts_by_user(
    categories: DataFrame, feeds: DataFrame, feed_stars: DataFrame
) -> DataFrame:
    """Count feeds, stars and categories per user_id, using per-feed star counts."""
    feeds_and_categories = (
        feeds.select(col("id").alias("feed_id"), "user_id")
        .join(feed_stars, "feed_id", "left")
        .unionByName(
            categories.select(col("id").alias("category_id"), "user_id"),
            allowMissingColumns=True,
        )
    )
    return feeds_and_categories.groupBy("user_id").agg(
        count("feed_id").alias("feeds_count"),
        coalesce(F.sum("stars"), lit(0)).alias("starred_count"),
        count("category_id").alias("category_count"),
    )


def build_user_summary_rows(
    users: DataFrame, categories: DataFrame, feeds: DataFrame, feed_stars: DataFrame
) -> DataFrame:
    """Return the unsorted rows of `user_summary`."""
    counts = aggregate_counts_by_user(categories, feeds, feed_stars)
    user_names = users.select(
        col("id").alias("user_id"), col("username").alias("user_name")
    )
    return (
        counts.where("feeds_count > 0").join(user_names, "user_id").select(*USER_FIELDS)
    )


def user_summary(
    users: DataFrame,
    categories: DataFrame,
    feeds: DataFrame,
    entries: DataFrame,
    collation: str | None = None,
) -> DataFrame:
    """Return feed, star and category counts for each user with a feed, sorted by user name.

    Text sorts by code point unless a Spark `collation` such as 'UNICODE' is given.
    """
    counts = build_user_summary_rows(
        users, categories, feeds, count_stars_per_feed(entries)
    )
    return counts.orderBy(*_text_order(["user_name"], collation), "user_id")


def icon_data_uris(icons: DataFrame, default_icon: str = BLANK_ICON) -> DataFrame:
    """Encode each icon as a data URI for inline display; empty icons get `default_icon`."""
    return icons.select(
        col("id").alias("icon_id"),
        "mime_type",
        coalesce(data_uri("content", "mime_type"), lit(default_icon)).alias("data_uri"),
        (coalesce(length("content"), lit(0)) == 0).alias("is_default"),
    )


def with_icons(
    df: DataFrame, icons: DataFrame, default_icon: str = BLANK_ICON
) -> DataFrame:
    """Add the feed_icon and feed_icon_mime columns by joining on icon_id.

    Icons are the largest values, so each is encoded once and joined last.
    """
    icon_lookup = icons if is_small(icons, "content") else icons.hint("merge")
    return _join_icons(df, icon_lookup, default_icon)


def with_icons_by_partition(
    df: DataFrame, icons: DataFrame, default_icon: str, num_partitions: int
) -> DataFrame:
    """Like `with_icons`, partitioned by the PARTITION_COLUMN ids in [0, `num_partitions`).

    Rows are shuffled once, without icons, and each partition receives one copy of every icon it
    references. This scans `df` twice, so it should be backed by a materialized table.
    """
    # Spark may reshuffle two single-partition join inputs, but preserves partitioning by id.
    num_partitions = max(num_partitions, 2)
    partitioned = df.repartitionById(num_partitions, PARTITION_COLUMN)
    if _can_broadcast_icons(icons):
        return _join_icons(partitioned, broadcast(icons), default_icon)
    icon_keys = df.select(PARTITION_COLUMN, col("icon_id").alias("id")).distinct()
    replicated_icons = icon_keys.join(icons.hint("merge"), "id").repartitionById(
        num_partitions, PARTITION_COLUMN
    )
    return _join_icons(
        partitioned, replicated_icons.hint("merge"), default_icon, PARTITION_COLUMN
    )


def with_icons_by_range(
    df: DataFrame,
    icons: DataFrame,
    default_icon: str,
    sort_order: Sequence[Column | str],
    stored_ranges: int | None = None,
) -> DataFrame:
    """Like `with_icons`, with the output range-partitioned by `sort_order`.

    Spark samples range bounds by running the upstream plan an extra time, so rows are partitioned
    while still narrow and icons are joined only once, afterwards. A small icon table is broadcast.
    Otherwise rows are shuffled for the join and then back to their range partitions. Passing a
    partition count as `stored_ranges` avoids those shuffles but eagerly writes a scratch table.
    """
    conf = df.sparkSession.conf
    partition_args = [stored_ranges] if stored_ranges else []
    partitioned = df.repartitionByRange(*partition_args, *sort_order)
    if _can_broadcast_icons(icons):
        return _join_icons(partitioned, broadcast(icons), default_icon)
    if stored_ranges:
        with_partition_id = partitioned.sortWithinPartitions(*sort_order).withColumn(
            PARTITION_COLUMN, spark_partition_id()
        )
        materialized = materialize(with_partition_id, compression="zstd")
        return with_icons_by_partition(
            materialized, icons, default_icon, stored_ranges
        ).drop(PARTITION_COLUMN)
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    with_range_id = df.repartitionByRange(num_partitions, *sort_order).withColumn(
        "_range", spark_partition_id()
    )
    enriched = _join_icons(with_range_id, icons.hint("merge"), default_icon)
    return enriched.repartitionById(num_partitions, "_range").drop("_range")


def build_feed_catalog_rows(tables: ReaderTables) -> DataFrame:
    """Return the unsorted rows of `feed_catalog`, before the icon join."""
    feed_details = tables.with_owner_and_category(tables.linked_feeds())
    return feed_details.withColumn("user_id", col("account_id"))


def catalog_rows(tables: ReaderTables, default_icon: str = BLANK_ICON) -> DataFrame:
    """Return the unsorted rows of `feed_catalog`."""
    enriched = with_icons(build_feed_catalog_rows(tables), tables.icons, default_icon)
    return enriched.select(*FEED_FIELDS, "icon_id")


def feed_catalog(
    tables: ReaderTables, default_icon: str = BLANK_ICON, collation: str | None = None
) -> DataFrame:
    """Return all subscriptions with owner, category and icon, sorted by owner, category and title.

    A feed whose owner has no account gets a null user_id.
    """
    text_order = _text_order(["user_name", "feed_category", "feed_title"], collation)
    sort_order = [*text_order, "feed_id", "icon_id"]
    enriched = with_icons_by_range(
        build_feed_catalog_rows(tables), tables.icons, default_icon, sort_order
    )
    return enriched.select(*FEED_FIELDS, "icon_id").sortWithinPartitions(*sort_order)


def recent_feed_order() -> list[Column]:
    """Return the sort order for `recent_feeds`."""
    return [desc("feed_id"), asc("icon_id")]


def recent_star_order(timestamp_col: str) -> list[Column]:
    """Return the newest-first sort order for stars by `timestamp_col`, with nulls first."""
    return [desc_nulls_first(timestamp_col), desc("entry_id"), asc("icon_id")]


def select_recent_feeds(tables: ReaderTables, limit: int) -> DataFrame:
    """Return the rows of `recent_feeds`, before the icon join."""
    return top_n(
        build_feed_catalog_rows(_prune_to_recent_feeds(tables, limit)),
        recent_feed_order(),
        limit,
    )


def recent_feeds(
    tables: ReaderTables, limit: int = Limits.new_feeds, default_icon: str = BLANK_ICON
) -> DataFrame:
    """Return catalog rows for the newest subscriptions. Only the id column needs a full scan."""
    catalog = catalog_rows(
        _prune_to_recent_feeds(tables, limit).with_linked_icons(), default_icon
    )
    return top_n(catalog, recent_feed_order(), limit).select(
        "position", *catalog.columns
    )


def star_rows(tables: ReaderTables, default_icon: str = BLANK_ICON) -> DataFrame:
    """Return the unsorted rows of `starred_entries`. Stars are shuffled once, by feed."""
    feed_details = tables.with_owner_and_category(tables.linked_feeds())
    enriched_feeds = with_icons(feed_details, tables.icons, default_icon)
    stars = _select_stars(tables.entries).join(enriched_feeds, "feed_id", "left")
    return stars.fillna({"feed_icon": default_icon}).select(
        *STAR_FIELDS, "entry_id", "icon_id"
    )


def starred_entries(tables: ReaderTables, default_icon: str = BLANK_ICON) -> DataFrame:
    """Return all stars with feed, owner, category and icon, most recently published first.

    A star is attributed to its feed's user_id, even if that user has no account.
    """
    sort_order = recent_star_order("entry_published_at")
    enriched = with_icons_by_range(
        _join_stars_to_catalog(tables), tables.icons, default_icon, sort_order
    )
    return enriched.select(*STAR_FIELDS, "entry_id", "icon_id").sortWithinPartitions(
        *sort_order
    )


def select_recent_stars(tables: ReaderTables, limit: int) -> DataFrame:
    """Return the rows of `recent_stars`, before the icon join."""
    stars = _join_stars_to_catalog(_prune_to_recent_stars(tables, limit))
    return top_n(stars, recent_star_order("entry_changed_at"), limit)


def recent_stars(
    tables: ReaderTables, limit: int = Limits.new_stars, default_icon: str = BLANK_ICON
) -> DataFrame:
    """Return the most recently changed stars across all users.

    Ranking uses only id and timestamp; text, feeds and icons are read just for the selected rows.
    """
    stars = star_rows(
        _prune_to_recent_stars(tables, limit).with_linked_icons(), default_icon
    )
    return top_n(stars, recent_star_order("entry_changed_at"), limit).select(
        "position", *stars.columns
    )


def select_user_top_stars(
    tables: ReaderTables, limit: int = Limits.user_stars
) -> DataFrame:
    """Return the rows of `user_top_stars`, before the icon join.

    A user's top N stars are a subset of the top N from each of their feeds. Taking the per-feed
    top N first means even a skewed feed sends at most `limit` rows per task into the joins.
    """
    *entry_order, icon_order = recent_star_order("entry_published_at")
    entries, feeds = tables.slices or (tables.entries, tables.linked_feeds())
    join_keys = SLICE_KEY if tables.slices else ["feed_id"]
    candidates = top_n_per_group(
        _select_stars(entries, join_keys), join_keys, entry_order, limit
    ).drop("position")
    joined = candidates.join(feeds, join_keys, "left")
    ranked = top_n_per_group(
        joined, ["user_id"], [*entry_order, icon_order], limit, "starred_order"
    )
    return (
        ranked.drop("slice")
        if tables.slices
        else tables.with_owner_and_category(ranked)
    )


def user_top_stars(
    tables: ReaderTables, limit: int = Limits.user_stars, default_icon: str = BLANK_ICON
) -> DataFrame:
    """Return each user's most recently published stars. A null user_id is ranked as one group."""
    enriched = with_icons(
        select_user_top_stars(tables, limit), tables.icons, default_icon
    )
    return enriched.select(*RANKED_STAR_FIELDS, "entry_id", "icon_id")


def _prune_to_recent_feeds(tables: ReaderTables, limit: int) -> ReaderTables:
    require_non_negative_int("limit", limit)
    recent_lookup = PushdownLookup(tables.feeds.orderBy(desc("id")).limit(limit), "id")
    return tables.around_feeds(recent_lookup.follow("id", tables.feeds))


def _prune_to_recent_stars(tables: ReaderTables, limit: int) -> ReaderTables:
    require_non_negative_int("limit", limit)
    stars = tables.entries.where("starred").orderBy(
        desc_nulls_first("changed_at"), desc("id")
    )
    recent_lookup = PushdownLookup(stars.limit(limit), "id", "feed_id")
    pruned_tables = tables.around_feeds(recent_lookup.follow("feed_id", tables.feeds))
    return replace(pruned_tables, entries=recent_lookup.follow("id", tables.entries))


def _text_order(columns: list[str], collation: str | None) -> list[Column]:
    return [
        asc_nulls_last(collate(name, collation) if collation else name)
        for name in columns
    ]


def _select_stars(
    entries: DataFrame, join_keys: Sequence[str] = ("feed_id",)
) -> DataFrame:
    entry_columns = ("id", "author", "title", "url", "published_at", "changed_at")
    alias_exprs = (f"{name} as entry_{name}" for name in entry_columns)
    return entries.where("starred").selectExpr(*join_keys, *alias_exprs)


def _join_stars_to_catalog(tables: ReaderTables) -> DataFrame:
    if tables.slices:
        stars, feeds = tables.slices
        return (
            _select_stars(stars, SLICE_KEY).join(feeds, SLICE_KEY, "left").drop("slice")
        )
    feed_details = tables.with_owner_and_category(tables.linked_feeds())
    return _select_stars(tables.entries).join(feed_details, "feed_id", "left")


def _can_broadcast_icons(icons: DataFrame) -> bool:
    return is_broadcast_enabled(icons.sparkSession) and is_small(icons, "content")


def _join_icons(
    df: DataFrame, icons: DataFrame, default_icon: str, *extra_join_keys: str
) -> DataFrame:
    encoded_icons = icons.select(
        *extra_join_keys,
        col("id").alias("icon_id"),
        data_uri("content", "mime_type").alias("feed_icon"),
        col("mime_type").alias("feed_icon_mime"),
    )
    return df.join(encoded_icons, [*extra_join_keys, "icon_id"], "left").fillna(
        {"feed_icon": default_icon}
    )


def run_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feeds, stars and categories for each user with at least one subscription."""
    return user_summary(
        *read_tables(spark, data_dir, "users", "categories", "feeds", "entries")
    )


def run_feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all subscriptions with owner, category and inline icon."""
    return feed_catalog(ReaderTables.from_folder(spark, data_dir))


def run_recent_feeds(
    spark: SparkSession, data_dir: str, limit: int = Limits.new_feeds
) -> DataFrame:
    """List the most recently added subscriptions."""
    return recent_feeds(ReaderTables.from_folder(spark, data_dir), limit)


def run_starred_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stars with feed, owner, category and inline icon."""
    return starred_entries(ReaderTables.from_folder(spark, data_dir))


def run_recent_stars(
    spark: SparkSession, data_dir: str, limit: int = Limits.new_stars
) -> DataFrame:
    """List the most recently changed stars."""
    return recent_stars(ReaderTables.from_folder(spark, data_dir), limit)


def run_user_top_stars(
    spark: SparkSession, data_dir: str, limit: int = Limits.user_stars
) -> DataFrame:
    """List each user's most recently published stars."""
    return user_top_stars(ReaderTables.from_folder(spark, data_dir), limit)


def run_icon_data_uris(
    spark: SparkSession, data_dir: str, default_icon: str = BLANK_ICON
) -> DataFrame:
    """Encode all stored icons as data URIs."""
    return icon_data_uris(read_table(spark, data_dir, "icons"), default_icon)
