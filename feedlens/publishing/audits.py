"""Bucket audit reports covering what a checksum-based sync does not detect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    substr,
    substring_index,
    when,
)

from feedlens import defaults
from feedlens.functions.paths import unquote_etag
from feedlens.operators.intervals import find_latest_covering_interval
from feedlens.operators.joins import join_group_aggregates
from feedlens.plans.refreshes import is_failure, refresh_health
from feedlens.publishing.plan import (
    DELETE,
    SKIP,
    UPLOAD,
    file_manifest,
    is_action,
    read_sync_inputs,
    remote_listing,
    sync_plan,
    filter_by_prefix,
    with_object_metadata,
)
from feedlens.settings import SyncSettings
from feedlens.sources.tables import read_table, read_tables


def header_drift(
    files: DataFrame, objects: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Find objects whose checksum matches but whose headers differ. A sync never fixes these."""
    stored = objects.select(
        "object_key",
        unquote_etag("etag").alias("md5"),
        col("content_type").alias("stored_type"),
        col("cache_control").alias("stored_cache"),
    )
    expected = file_manifest(files, settings).withColumnsRenamed(
        {"content_type": "wanted_type", "cache_control": "wanted_cache"}
    )
    return (
        expected.join(filter_by_prefix(stored, settings), ["object_key", "md5"])
        .where("not (stored_type <=> wanted_type and stored_cache <=> wanted_cache)")
        .select(
            "object_key", "stored_type", "wanted_type", "stored_cache", "wanted_cache"
        )
    )


def bucket_usage(
    files: DataFrame, objects: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Aggregate object, byte and orphan totals recursively per folder; '' is the bucket root.

    Objects are pre-aggregated by their immediate folder, then rolled up to its ancestors.
    """
    expected_keys = with_object_metadata(files, settings).select(
        "object_key", lit(True).alias("wanted")
    )
    is_orphan = col("object_key").startswith(settings.key_start) & isnull("wanted")
    leaf_folder = regexp_extract("object_key", r"(?s)\A.*/", 0)
    leaf_totals = (
        objects.join(expected_keys, "object_key", "left")
        .groupBy(leaf_folder.alias("leaf"))
        .agg(
            count("*").alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
            count_if(is_orphan).alias("orphan_count"),
            F.sum(when(is_orphan, col("size_bytes")).otherwise(0)).alias(
                "orphan_bytes"
            ),
        )
    )
    depths = sequence(lit(0), regexp_count("leaf", lit("/")))
    ancestor = expr("concat(substring_index(leaf, '/', depth), '/')")
    folder = when(col("depth") > 0, ancestor).otherwise("")
    return (
        leaf_totals.withColumn("depth", explode(depths))
        .groupBy(folder.alias("folder"), col("depth").cast("long").alias("depth"))
        .agg(
            *(
                (F.max if name == "last_modified" else F.sum)(name).alias(name)
                for name in leaf_totals.columns[1:]
            )
        )
    )


def moved_objects(
    files: DataFrame, objects: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Pending uploads whose bytes an orphan already holds, as after a file was renamed.

    `source_key` is the first such orphan by key. Empty files are left out, as all of them match.
    """
    expected_keys = with_object_metadata(files, settings).select("object_key")
    orphans_by_checksum = (
        remote_listing(objects, settings)
        .join(expected_keys, "object_key", "left_anti")
        .groupBy(col("etag").alias("md5"))
        .agg(F.min("object_key").alias("source_key"), count("*").alias("source_count"))
    )
    uploads = (
        sync_plan(files, objects, settings)
        .where(is_action(UPLOAD))
        .where("size_bytes > 0")
    )
    moved = join_group_aggregates(uploads, orphans_by_checksum, ["md5"])
    return moved.select("object_key", "size_bytes", "source_key", "source_count")


def site_status(
    files: DataFrame,
    objects: DataFrame,
    runs: DataFrame,
    settings: SyncSettings,
    as_of: datetime,
) -> DataFrame:
    """Return each site's pending uploads and deletes, joined with the health of its refresh job.

    A site is a top-level folder under the prefix, and its job has the same name. Files outside any
    folder belong to the site ''. A site without runs is reported as unhealthy.
    """
    pending = (
        sync_plan(files, objects, settings)
        .groupBy(coalesce(_extract_site(settings), lit("")).alias("site"))
        .agg(
            count_if(is_action(UPLOAD)).alias("to_upload"),
            count_if(is_action(SKIP)).alias("unchanged"),
            count_if(is_action(DELETE)).alias("to_delete"),
            F.sum(when(is_action(UPLOAD), col("size_bytes"))).alias("upload_bytes"),
        )
    )
    health = refresh_health(runs, as_of).selectExpr(
        "job as site", "last_success", "healthy"
    )
    return pending.join(health, "site", "full").fillna(0).fillna(False)


def partial_publishes(
    objects: DataFrame, runs: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Find objects written during a failed refresh, which may leave their site partially updated.

    Each object is matched to the latest-starting failed run that covers its write. `repaired` is
    true if a successful run started after that run finished.
    """
    site_objects = filter_by_prefix(objects, settings).select(
        "object_key", _extract_site(settings).alias("job"), "last_modified"
    )
    site_objects = site_objects.dropna()
    matched_failures = find_latest_covering_interval(
        site_objects,
        runs.where(is_failure()),
        "job",
        "last_modified",
        "started_at",
        "finished_at",
    )
    last_success = (
        runs.where("ok")
        .groupBy("job")
        .agg(F.max("started_at").alias("last_good_start"))
    )
    is_repaired = coalesce(col("last_good_start") > col("finished_at"), lit(False))
    flagged = join_group_aggregates(
        matched_failures, last_success, ["job"], "left"
    ).withColumn("repaired", is_repaired)
    return join_group_aggregates(
        site_objects, flagged.drop("last_good_start"), ["job", "last_modified"]
    )


def _extract_site(settings: SyncSettings) -> Column:
    """Return the first folder after the prefix, or null if the key has none."""
    relative_key = substr("object_key", lit(len(settings.key_start) + 1))
    return when(relative_key.contains("/"), substring_index(relative_key, "/", 1))


def run_header_drift(
    spark: SparkSession, data_dir: str, sync: SyncSettings = defaults.SYNC
) -> DataFrame:
    """Find objects that are served with the wrong content type or cache policy."""
    return header_drift(*read_sync_inputs(spark, data_dir), sync)


def run_bucket_usage(
    spark: SparkSession, data_dir: str, sync: SyncSettings = defaults.SYNC
) -> DataFrame:
    """Aggregate the bucket's object, byte and orphan totals by folder."""
    return bucket_usage(*read_sync_inputs(spark, data_dir), sync)


def run_moved_objects(
    spark: SparkSession, data_dir: str, sync: SyncSettings = defaults.SYNC
) -> DataFrame:
    """Find uploads that could be copied from an object about to be deleted."""
    return moved_objects(*read_sync_inputs(spark, data_dir), sync)


def run_site_status(
    spark: SparkSession,
    data_dir: str,
    sync: SyncSettings = defaults.SYNC,
    as_of: datetime = defaults.HEALTH_AS_OF,
) -> DataFrame:
    """Report every site's health and pending changes."""
    runs = read_table(spark, data_dir, "refresh_runs")
    return site_status(*read_sync_inputs(spark, data_dir), runs, sync, as_of)


def run_partial_publishes(
    spark: SparkSession, data_dir: str, sync: SyncSettings = defaults.SYNC
) -> DataFrame:
    """Find objects written during a failed refresh."""
    objects, runs = read_tables(spark, data_dir, "remote_objects", "refresh_runs")
    return partial_publishes(objects, runs, sync)
