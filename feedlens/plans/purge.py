"""Purge data orphaned by deleted accounts, so that no later build or stream publishes it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, every, isnotnull, lit

from feedlens.operators.joins import semi_join
from feedlens.session import run_concurrently
from feedlens.sources.tables import SourceError, read_table, table_location
from feedlens.storage.in_place import replace_in_place
from feedlens.storage.scratch import (
    materialize,
    resolve_output_folder,
    qualify_location,
)

# Maps each table to its purge key column and the table whose IDs that column references.
PURGE_KEYS = {
    "users": ("id", "users"),
    "categories": ("id", "categories"),
    "feeds": ("id", "feeds"),
    "entries": ("id", "entries"),
    "feed_icons": ("feed_id", "feeds"),
    "icons": ("id", "icons"),
    "feed_changes": ("feed_id", "feeds"),
    "entry_changes": ("entry_id", "entries"),
}


def find_orphaned_ids(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the IDs to purge, keyed by table name.

    An account counts as deleted if it is referenced as an owner but has no row in `users`. The
    purge cascades to its categories, every feed it ever owned and every entry ever in those feeds.
    An icon is purged when all the feeds that link to it are purged.
    """

    def select_orphaned_ids(df: DataFrame) -> DataFrame:
        user_ids = tables["users"].selectExpr("id as user_id")
        return (
            df.dropna(subset="user_id")
            .join(user_ids, "user_id", "left_anti")
            .select("id")
        )

    def union_with_change_log(
        table: str, log_table: str, foreign_key: str
    ) -> DataFrame:
        return (
            tables[table]
            .select("id", foreign_key)
            .union(tables[log_table].select(PURGE_KEYS[log_table][0], foreign_key))
        )

    orphaned_feeds = materialize(
        select_orphaned_ids(
            union_with_change_log("feeds", "feed_changes", "user_id")
        ).distinct()
    )
    orphaned_entries = semi_join(
        union_with_change_log("entries", "entry_changes", "feed_id"),
        "feed_id",
        orphaned_feeds,
        "id",
    )
    icon_links = tables["feed_icons"].join(
        orphaned_feeds, col("feed_id") == col("id"), "left"
    )
    orphaned_icons = (
        icon_links.groupBy("icon_id")
        .agg(every(isnotnull("id")).alias("goes"))
        .where("goes")
    )
    return {
        "users": orphaned_feeds.limit(0),
        "categories": materialize(select_orphaned_ids(tables["categories"])),
        "feeds": orphaned_feeds,
        "entries": materialize(orphaned_entries.select("id").distinct()),
        "icons": materialize(orphaned_icons.selectExpr("icon_id as id")),
    }


def purge_accounts(spark: SparkSession, data_dir: str, purged_dir: str) -> DataFrame:
    """Copy a data folder without the IDs from `find_orphaned_ids`, and count removed rows per ID.

    The copy is a valid data folder, and purged rows are never written to it. A rerun overwrites
    the copy's files in place, so no earlier version remains, and completes an interrupted purge.
    """
    purged_dir = qualify_location(spark, purged_dir)
    if purged_dir == qualify_location(spark, data_dir):
        raise SourceError(
            "a purge leaves its source as it is, and needs a folder of its own"
        )
    tables = {name: read_table(spark, data_dir, name) for name in PURGE_KEYS}
    orphaned_ids = find_orphaned_ids(tables)

    def purge_table(name: str) -> DataFrame:
        (key_column, referenced_table), df = PURGE_KEYS[name], tables[name]
        ids_to_purge = orphaned_ids[referenced_table].toDF(key_column)
        retained = df.join(ids_to_purge, key_column, "left_anti").select(*df.columns)
        replace_in_place(retained, table_location(purged_dir, name))
        removed = df.join(ids_to_purge, key_column, "left_semi")
        by_id = removed.groupBy(
            lit(name).alias("table_name"), col(key_column).alias("row_id")
        )
        return by_id.agg(count("*").alias("removed_rows"))

    return reduce(DataFrame.union, run_concurrently(spark, purge_table, PURGE_KEYS))


def run_account_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables and change logs without deleted accounts' data, and report the removals."""
    return purge_accounts(
        spark, data_dir, resolve_output_folder(spark, "purged", output_dir)
    )
