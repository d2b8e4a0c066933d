"""Sync planning. Nothing in this module writes to an object store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, explode, isnull, lit, when

from feedlens import defaults
from feedlens.functions.paths import (
    unquote_etag,
    cache_control,
    content_type,
    is_publishable,
)
from feedlens.settings import SyncSettings
from feedlens.sources.tables import read_table, read_tables
from feedlens.storage.documents import to_inline_files

UPLOAD = "upload"
SKIP = "skip"
DELETE = "delete"

MANIFEST_COLUMNS = (
    "object_key",
    "rel_path",
    "size_bytes",
    "md5",
    "content_type",
    "cache_control",
)


def is_action(action: str) -> Column:
    """Return a predicate matching sync plan rows with the given action."""
    return col("action") == action


def with_object_metadata(files: DataFrame, settings: SyncSettings) -> DataFrame:
    """Filter to publishable files and add their object key and header columns."""
    return files.where(is_publishable("rel_path")).withColumns(
        {
            "object_key": concat(lit(settings.key_start), "rel_path"),
            "content_type": content_type("rel_path", settings),
            "cache_control": cache_control("rel_path", settings),
        }
    )


def file_manifest(files: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return the key, size, checksum and headers of each publishable file, without its content."""
    return with_object_metadata(files, settings).select(*MANIFEST_COLUMNS)


def filter_by_prefix(objects: DataFrame, settings: SyncSettings) -> DataFrame:
    """Filter to objects under the site's prefix. A sync ignores all other objects."""
    return objects.where(col("object_key").startswith(settings.key_start))


def remote_listing(objects: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return the site's remote keys, with ETags unquoted for comparison with checksums."""
    return filter_by_prefix(objects, settings).select(
        "object_key", unquote_etag("etag").alias("etag")
    )


def sync_plan(
    files: DataFrame, objects: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return the manifest columns, remote `etag` and `action` for every local or remote key.

    Only content is compared: a file is skipped if its checksum equals the ETag exactly, regardless
    of headers. Keys without a file are marked for deletion, or omitted if `delete_orphans` is off.
    """
    manifest = file_manifest(files, settings)
    listing = remote_listing(objects, settings)
    joined = manifest.join(
        listing, "object_key", "full" if settings.delete_orphans else "left"
    )
    action = when(isnull("md5"), DELETE).when(col("md5") == col("etag"), SKIP)
    return joined.withColumn("action", action.otherwise(UPLOAD))


def orphan_objects(
    files: DataFrame, objects: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return the site's remote objects with no matching publishable file. Only paths are read."""
    expected_keys = with_object_metadata(files, settings).select("object_key")
    orphans = filter_by_prefix(objects, settings).join(
        expected_keys, "object_key", "left_anti"
    )
    return orphans.select("object_key", "size_bytes", "last_modified")


def action_counts() -> dict[str, Column]:
    """Return aggregate expressions that count a plan's uploads, skips and deletes."""
    return {
        "uploaded": count_if(is_action(UPLOAD)),
        "skipped": count_if(is_action(SKIP)),
        "deleted": count_if(is_action(DELETE)),
    }


def sync_summary(plan: DataFrame) -> DataFrame:
    """Return a plan's action counts in two rows: with orphan deletion enabled and disabled."""
    counts = plan.agg(*(count.alias(name) for name, count in action_counts().items()))
    counts_by_mode = counts.select(
        explode(lit([True, False])).alias("delete_orphans"), "*"
    )
    deleted = when(col("delete_orphans"), col("deleted")).otherwise(0)
    return counts_by_mode.withColumn("deleted", deleted)


def read_sync_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the files to publish and the bucket inventory from the tables in `data_dir`."""
    files, objects = read_tables(spark, data_dir, "site_files", "remote_objects")
    return to_inline_files(files), objects


def run_remote_listing(
    spark: SparkSession, data_dir: str, sync: SyncSettings = defaults.SYNC
) -> DataFrame:
    """List the objects stored under the site's prefix."""
    return remote_listing(read_table(spark, data_dir, "remote_objects"), sync)


def run_orphan_objects(
    spark: SparkSession, data_dir: str, sync: SyncSettings = defaults.SYNC
) -> DataFrame:
    """List the objects that the next sync would delete."""
    return orphan_objects(*read_sync_inputs(spark, data_dir), sync)


def run_sync_plan(
    spark: SparkSession, data_dir: str, sync: SyncSettings = defaults.SYNC
) -> DataFrame:
    """Dry-run a sync, reporting whether each key would be uploaded, skipped or deleted."""
    plan = sync_plan(*read_sync_inputs(spark, data_dir), sync)
    return plan.select("object_key", "action", "md5", "etag")


def run_sync_summary(
    spark: SparkSession, data_dir: str, sync: SyncSettings = defaults.SYNC
) -> DataFrame:
    """Count the planned sync actions, with and without orphan deletion."""
    return sync_summary(sync_plan(*read_sync_inputs(spark, data_dir), sync))
