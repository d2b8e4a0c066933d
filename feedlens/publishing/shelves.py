"""Publish each shelf (a user's feeds and stars) as its own JSON object to keep uploads small."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    when,
    zeroifnull,
)

from feedlens.operators.changes import ENTRY_LOG, FEED_LOG
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.tasks import repartition_by_workload, choose_task_count
from feedlens.plans.reader import PARTITION_COLUMN, with_icons, with_icons_by_partition
from feedlens.publishing.stores import ObjectStore, list_objects
from feedlens.publishing.sync import SyncResult, sync_files
from feedlens.settings import SiteSettings, SyncSettings
from feedlens.sources.tables import ReaderTables, read_table
from feedlens.storage.documents import (
    COMPRESSED_TEXT_OPTIONS,
    assemble_files,
    get_max_inline_bytes,
    read_texts,
)
from feedlens.storage.scratch import materialize, materialize_with_metrics
from feedlens.website.json_text import shelf_fragment
from feedlens.website.records import outline, shelf_owner, shelf_path, shelf_records

SHELF_SYNC = SyncSettings(prefix="shelves")

# Approximate JSON size of a record's field names, numbers and timestamps.
ESTIMATED_RECORD_BYTES = 400
SHELF_BYTES_PER_TASK = 48 * 1024 * 1024


def publish_shelves(
    tables: ReaderTables,
    site: SiteSettings,
    store: ObjectStore,
    sync: SyncSettings = SHELF_SYNC,
) -> SyncResult:
    """Sync the store so that the prefix contains exactly the current shelves.

    Serialization is deterministic, so the checksum-based sync skips unchanged shelves.
    """
    records = materialize(shelf_records(tables, site), compression="zstd")
    files = materialize(
        _build_shelf_files(records, tables.icons, site.default_icon),
        **COMPRESSED_TEXT_OPTIONS,
    )
    return sync_files(files, store, sync, allow_empty=True, in_place=True)


def _build_shelf_files(
    records: DataFrame, icons: DataFrame, default_icon: str
) -> DataFrame:
    """Build each shelf's JSON file, shuffling records before icons and markup widen the rows.

    A shelf that may exceed the inline size limit is spread across tasks rather than co-located.
    """
    is_large = col("size_bytes") > get_max_inline_bytes(records.sparkSession)
    sizes, metrics = materialize_with_metrics(
        _estimate_shelf_sizes(records, icons, default_icon),
        large=count_if(is_large),
        small_bytes=F.sum(when(~is_large, col("size_bytes"))),
    )
    num_partitions = choose_task_count(
        records.sparkSession, (metrics["small_bytes"] or 0) / SHELF_BYTES_PER_TASK
    )
    line_columns = [
        shelf_path(".json").alias("rel_path"),
        "place",
        shelf_fragment("\t").alias("line"),
    ]

    def build_small_files(df: DataFrame) -> DataFrame:
        partitioned = df.withColumn(
            PARTITION_COLUMN, pmod(F.hash("user_id"), lit(num_partitions))
        )
        outlined = outline(
            with_icons_by_partition(partitioned, icons, default_icon, num_partitions),
            PARTITION_COLUMN,
        )
        return assemble_files(
            outlined.select(PARTITION_COLUMN, *line_columns), PARTITION_COLUMN
        )

    if not metrics["large"]:
        return build_small_files(records)
    large_shelf_users = materialize(sizes.where(is_large).select("user_id"))
    small_records, large_records = (
        join_group_aggregates(records, large_shelf_users, ["user_id"], how)
        for how in ("anti", "semi")
    )
    large_lines = with_icons(outline(large_records), icons, default_icon).select(
        *line_columns
    )
    return build_small_files(small_records).unionByName(assemble_files(large_lines))


def _estimate_shelf_sizes(
    records: DataFrame, icons: DataFrame, default_icon: str
) -> DataFrame:
    """Estimate each shelf's JSON size from column lengths. Returns user_id and size_bytes."""
    string_columns = (name for name, dtype in records.dtypes if dtype == "string")
    record_bytes = (
        octet_length(concat_ws("", *string_columns))
        + ESTIMATED_RECORD_BYTES
        + len(default_icon)
    )
    icon_bytes = ceil(length("content") / 3) * 4 + 2 * zeroifnull(
        octet_length("mime_type")
    )
    icon_sizes = icons.select(col("id").alias("icon_id"), icon_bytes.alias("icon"))
    return (
        records.select("user_id", "icon_id", record_bytes.alias("own"))
        .join(icon_sizes, "icon_id", "left")
        .groupBy("user_id")
        .agg(F.sum(col("own") + zeroifnull("icon")).alias("size_bytes"))
    )


def stored_shelf_sizes(
    spark: SparkSession, store: ObjectStore, sync: SyncSettings = SHELF_SYNC
) -> DataFrame:
    """Count the records in each currently stored shelf. Returns object_key, feeds and stars."""
    objects = list_objects(spark, store, sync.key_start)
    object_count, total_bytes = objects.agg(count("*"), F.sum("size_bytes")).first()
    exploded = objects.withColumn("piece", explode("pieces")).withColumn(
        "pieces", array("piece")
    )
    chunks = read_texts(
        repartition_by_workload(exploded, object_count, total_bytes or 0), "object_key"
    )
    # Every record ends in '}' and a tab, and a star record's last field is `starred_order`.
    record_count = regexp_count("text", lit(r"\}\t"))
    star_count = regexp_count("text", lit(r'"starred_order":\d+\}\t'))
    chunk_counts = chunks.select(
        "object_key", record_count.alias("records"), star_count.alias("stars")
    )
    return materialize(
        chunk_counts.groupBy("object_key").agg(
            F.sum(col("records") - col("stars")).alias("feeds"),
            F.sum("stars").alias("stars"),
        )
    )


def republish_shelves(
    spark: SparkSession, data_dir: str, site: SiteSettings, store: ObjectStore
) -> DataFrame:
    """Publish all shelves, apply both change logs, republish, and report the changes per shelf."""
    tables = ReaderTables.from_folder(spark, data_dir)
    publish_shelves(tables, site, store)
    before = stored_shelf_sizes(spark, store).toDF(
        "object_key", "feeds_before", "stars_before"
    )

    updated_tables = {
        log.table: log.applied(
            getattr(tables, log.table), read_table(spark, data_dir, log.name)
        )
        for log in (FEED_LOG, ENTRY_LOG)
    }
    plan = publish_shelves(replace(tables, **updated_tables), site, store).plan
    after = stored_shelf_sizes(spark, store).toDF(
        "object_key", "feeds_after", "stars_after"
    )

    count_columns = ("feeds_before", "feeds_after", "stars_before", "stars_after")
    comparison = plan.join(before, "object_key", "left").join(
        after, "object_key", "left"
    )
    return comparison.select(
        shelf_owner("object_key").alias("user_id"), "action", *count_columns
    )
