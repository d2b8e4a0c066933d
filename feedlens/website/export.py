"""Export the site data as JSON Lines for downstream consumers, with one folder per section."""

from __future__ import annotations

import json
import re
from functools import reduce
from itertools import groupby
from math import ceil
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    flatten,
    length,
    lit,
    map_from_arrays,
    map_values,
    pmod,
    posexplode,
    size,
    when,
)

from feedlens import defaults
from feedlens.functions.arrays import collect_ordered
from feedlens.functions.markup import concat_parts
from feedlens.operators.tasks import RowIterator, for_each_partition, choose_task_count
from feedlens.plans.reader import with_icons
from feedlens.settings import SiteSettings
from feedlens.sources.tables import ReaderTables
from feedlens.storage.files import (
    join_path,
    list_children,
    is_folder,
    read_bytes,
    write_file,
)
from feedlens.storage.ranges import get_piece_bytes
from feedlens.storage.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    qualify_location,
    scratch_scope,
)
from feedlens.website.json_text import list_item, shelf_fragment
from feedlens.website.records import SHELVES, outline, site_records, user_key

STATUS_FILE = "status.json"
PART_NAME = re.compile(r"part-([0-9]{5,})\.jsonl")

# Read records as maps so that null fields can be distinguished from missing ones.
RECORD_TYPE = "map<string, string>"
ITEM_TYPES = {
    "new_feeds": RECORD_TYPE,
    "new_stars": RECORD_TYPE,
    "users": RECORD_TYPE,
    SHELVES: f"""struct<
        name: string,
        feed_categories: map<string, struct<id: bigint, feeds: array<{RECORD_TYPE}>>>,
        stars: array<{RECORD_TYPE}>
    >""",
}


def build_site_snapshot(tables: ReaderTables, settings: SiteSettings) -> DataFrame:
    """Return one row per data.json item, with its section, item_key and serialized JSON.

    item_key is the position for new_feeds and new_stars, and the user id otherwise. Each shelf is
    a single item.
    """
    records = materialize(site_records(tables, settings))
    list_records, shelf_records = (
        with_icons(df, tables.icons, settings.default_icon)
        for df in (records.where(col("section") != SHELVES), outline(records))
    )
    list_items = list_records.select(
        "section",
        coalesce(col("position").cast("string"), user_key()).alias("item_key"),
        list_item().alias("item"),
    )
    shelves = shelf_records.groupBy("section", user_key().alias("item_key")).agg(
        array_join(collect_ordered("place", shelf_fragment()), "").alias("item")
    )
    return list_items.unionByName(shelves)


def export_site_data(
    tables: ReaderTables, settings: SiteSettings, export_dir: str
) -> None:
    """Write one {"item_key", "item"} line per item, overwriting the export in `export_dir`.

    Each section is a folder of numbered part files. A rerun overwrites every existing part file,
    so no stale lines remain. The status file marks the export as incomplete during the write.
    """
    spark = tables.feeds.sparkSession
    folder = qualify_location(spark, export_dir)

    def write_partition(rows: RowIterator) -> None:
        for (section, part_number), file_rows in groupby(
            rows, itemgetter("section", "file")
        ):
            path = join_path(folder, section, f"part-{part_number:05}.jsonl")
            write_file(path, (row["line"] for row in file_rows if row["line"]))

    with scratch_scope():
        line = concat_parts(
            '{"item_key":"', col("item_key"), '","item":', col("item"), "}\n"
        )
        items = build_site_snapshot(tables, settings).select(
            "section", line.cast("binary").alias("line")
        )
        sizes = {
            s: F.sum(when(col("section") == s, length("line"))) for s in ITEM_TYPES
        }
        lines, sizes = materialize_with_metrics(items, **sizes)
        file_counts = {
            name: _compute_file_count(spark, join_path(folder, name), sizes[name])
            for name in sizes
        }
        file_count_map = map_from_arrays(
            lit(list(file_counts)), lit(list(file_counts.values()))
        )
        bucketed = lines.withColumn(
            "file", pmod(F.hash("line"), file_count_map[col("section")])
        )
        sections = spark.tvf.explode(file_count_map).toDF("section", "files")
        all_files = sections.selectExpr(
            "section", "explode(sequence(0, files - 1)) as file"
        )
        partitioned = bucketed.unionByName(
            all_files, allowMissingColumns=True
        ).repartition(
            choose_task_count(spark, sum(file_counts.values())), "section", "file"
        )
        _write_status(folder, complete=False)
        for_each_partition(
            partitioned.sortWithinPartitions("section", "file", "line"), write_partition
        )
        _write_status(folder, complete=True)


def read_section(spark: SparkSession, export_dir: str, section: str) -> DataFrame:
    """Read the item_key and item of each line in a section. The export must be complete."""
    folder = qualify_location(spark, export_dir)
    if not json.loads(read_bytes(join_path(folder, STATUS_FILE)))["complete"]:
        raise FileNotFoundError(f"{export_dir} holds no complete export")
    schema = f"item_key string, item {ITEM_TYPES[section]}"
    return spark.read.json(join_path(folder, section), schema=schema, mode="FAILFAST")


def _compute_file_count(
    spark: SparkSession, section_dir: str, size_bytes: int | None
) -> int:
    names = (
        (child.name for child in list_children(section_dir))
        if is_folder(section_dir)
        else ()
    )
    min_counts = (
        int(match[1]) + 1 for match in map(PART_NAME.fullmatch, names) if match
    )
    return max(1, ceil((size_bytes or 0) / get_piece_bytes(spark)), *min_counts)


def _write_status(folder: str, complete: bool) -> None:
    write_file(
        join_path(folder, STATUS_FILE), [json.dumps({"complete": complete}).encode()]
    )


def read_exported_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return one summary row per exported user, feed and star record, to validate the export."""

    def read_list_records(section: str, position: Column) -> DataFrame:
        items = read_section(spark, export_dir, section)
        return items.select(
            position.cast("long").alias("position"), col("item").alias("record")
        )

    def read_shelf_records(records: Column) -> DataFrame:
        shelves = read_section(spark, export_dir, SHELVES)
        exploded = shelves.select(posexplode(records).alias("index", "record"))
        return exploded.select(
            (col("index").cast("long") + 1).alias("position"), "record"
        )

    feeds = flatten(map_values("item.feed_categories").getField("feeds"))
    summaries = [
        _summarize_records(read_list_records("users", lit(1)), "user", "user_name"),
        _summarize_records(
            read_list_records("new_feeds", col("item_key")), "new_feed", "feed_title"
        ),
        _summarize_records(
            read_list_records("new_stars", col("item_key")), "new_star", "entry_title"
        ),
        _summarize_records(read_shelf_records(feeds), "shelf_feed", "feed_title"),
        _summarize_records(
            read_shelf_records(col("item.stars")), "shelf_star", "entry_title"
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _summarize_records(records: DataFrame, kind: str, title_field: str) -> DataFrame:
    record = col("record")
    return records.select(
        lit(kind).alias("kind"),
        record["user_id"].cast("long").alias("user_id"),
        "position",
        size(record).cast("long").alias("field_count"),
        record[title_field].alias("title"),
        record["entry_published_at"].alias("published_text"),
        record["entry_changed_at"].alias("changed_text"),
    )


def run_site_snapshot(
    spark: SparkSession, data_dir: str, site: SiteSettings = defaults.SITE
) -> DataFrame:
    """Return all of the site's data, one JSON item per row, without writing a site."""
    return build_site_snapshot(ReaderTables.from_folder(spark, data_dir), site)


def run_site_data_export(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = defaults.SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the site data as JSON Lines, then read it back and return a summary of each record."""
    folder = resolve_output_folder(spark, "export", output_dir)
    export_site_data(ReaderTables.from_folder(spark, data_dir), site, folder)
    return read_exported_records(spark, folder)
