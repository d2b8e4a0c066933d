"""Export shelves as OPML, the format feed readers use to import subscription lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, regexp_replace

from feedlens.functions.markup import concat_parts, escape_html, concat_if
from feedlens.functions.text import has_text, null_if_empty
from feedlens.sources.tables import ReaderTables
from feedlens.storage.scratch import materialize, resolve_output_folder
from feedlens.website.records import feed_records, outline, shelf_path
from feedlens.website.shelf_files import write_shelf_files

DOCUMENT_START = (
    '<?xml version="1.0" encoding="UTF-8"?><opml version="2.0"><head><title>'
)
EMPTY_DOCUMENT = f"{DOCUMENT_START}</title></head><body></body></opml>"

# Characters that are invalid in XML, even when escaped.
INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"


def write_shelf_opml(tables: ReaderTables, opml_dir: str) -> DataFrame:
    """Write one OPML file per user with at least one subscription.

    Feeds are grouped by category title, as on the site. Uncategorized feeds come last, outside
    any group, and feeds without a URL are skipped. Returns the user_id, rel_path, size_bytes
    and feed count of each file.
    """
    feeds_with_url = tables.feeds.where(has_text("feed_url"))
    tables_without_icons = replace(
        tables, feeds=feeds_with_url, feed_icons=tables.feed_icons.limit(0)
    )
    records = materialize(feed_records(tables_without_icons).dropna(subset="user_id"))
    lines = outline(records).withColumn("line", _line())
    written_files = write_shelf_files(lines, opml_dir, ".opml", EMPTY_DOCUMENT)
    by_shelf = records.groupBy("user_id", shelf_path(".opml").alias("rel_path"))
    file_stats = by_shelf.agg(count("*").alias("feeds")).join(written_files, "rel_path")
    return file_stats.select("user_id", "rel_path", "size_bytes", "feeds")


def _line() -> Column:
    has_category = isnotnull("heading")
    title = coalesce(null_if_empty(col("feed_title")), "feed_url")
    return concat_parts(
        concat_if(
            col("first_feed"),
            DOCUMENT_START,
            _escape_xml("user_name"),
            "</title></head><body>",
        ),
        concat_if(
            has_category & col("opens_list"),
            '<outline text="',
            _escape_xml("heading"),
            '">',
        ),
        concat_parts(
            '<outline type="rss" text="',
            _escape_xml(title),
            '" xmlUrl="',
            _escape_xml("feed_url"),
            '"',
        ),
        concat_if(has_text("site_url"), ' htmlUrl="', _escape_xml("site_url"), '"'),
        "/>",
        concat_if(has_category & col("closes_list"), "</outline>"),
        concat_if(col("last_feed"), "</body></opml>"),
    )


def _escape_xml(text: Column | str) -> Column:
    return escape_html(regexp_replace(text, INVALID_XML_CHARS, "�"))


def run_shelf_opml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's subscriptions to an OPML file and return one row per file."""
    tables = ReaderTables.from_folder(spark, data_dir)
    return write_shelf_opml(tables, resolve_output_folder(spark, "opml", output_dir))
