"""Build per-user shelves as nested rows and as standalone HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    flatten,
    max_by,
    struct,
    transform,
    when,
)

from feedlens import defaults
from feedlens.functions.arrays import collect_ordered
from feedlens.functions.text import to_display_text
from feedlens.plans import reader
from feedlens.settings import SiteSettings
from feedlens.sources.tables import ReaderTables
from feedlens.storage.documents import read_texts
from feedlens.storage.scratch import materialize, resolve_output_folder
from feedlens.website import display, html_text
from feedlens.website.records import is_kind, outline, shelf_path, shelf_records
from feedlens.website.shelf_files import write_shelf_files


def build_user_shelves(tables: ReaderTables, settings: SiteSettings) -> DataFrame:
    """Return one nested row per shelf in site order: user_id, name, feed_categories and stars.

    Each shelf must fit in a single row. The jobs that write the site use flat records instead,
    so they handle shelves of any size.
    """
    is_feed = is_kind("shelf_feed")
    feed = when(is_feed, struct(*reader.FEED_FIELDS))
    star = when(~is_feed, struct(*reader.RANKED_STAR_FIELDS))
    title = when(is_feed, col("feed_category")).alias("title")
    sections = (
        reader.with_icons(
            shelf_records(tables, settings), tables.icons, settings.default_icon
        )
        .groupBy("user_id", col("user_name").alias("name"), "kind", title)
        .agg(
            F.min("place").alias("list_start"),
            max_by("feed_category_id", "place").alias("id"),
            collect_ordered(
                "place", struct(feed.alias("feed"), star.alias("star"))
            ).alias("records"),
        )
    )
    category = when(is_feed, struct("title", "id", col("records.feed").alias("feeds")))
    shelves = sections.groupBy("user_id", "name").agg(
        array_compact(collect_ordered("list_start", category)).alias("feed_categories"),
        flatten(collect_list(when(~is_feed, col("records.star")))).alias("stars"),
        F.min("list_start").alias("shelf"),
    )
    return shelves.orderBy("shelf").drop("shelf")


def write_shelf_pages(
    records: DataFrame, icons: DataFrame, settings: SiteSettings, pages_dir: str
) -> DataFrame:
    """Write one HTML page per shelf in `records` and return each page's rel_path and pieces."""
    header = html_text.page_start(settings)
    footer = html_text.PAGE_END
    lines = reader.with_icons(outline(records), icons, settings.default_icon).select(
        "user_id",
        html_text.shelf_order().alias("place"),
        html_text.shelf_line(settings, header, footer).alias("line"),
    )
    return write_shelf_files(
        lines, pages_dir, ".html", f"{header}<p>This shelf is gone.</p>{footer}"
    )


def build_page_contents(records: DataFrame, settings: SiteSettings) -> DataFrame:
    """Return each shelf page's anchor, headings and links as plain text, in page order."""
    is_feed = is_kind("shelf_feed")
    second_link = when(is_feed, display.subscribe_link(settings)).otherwise(
        to_display_text("entry_url")
    )
    item = struct(
        when(is_feed, struct("feed_category")).alias("category"),
        array(to_display_text("site_url"), second_link).alias("links"),
    )
    pages = records.groupBy("user_id", "user_name").agg(
        collect_ordered(html_text.shelf_order(), item).alias("items")
    )
    categories = array_distinct(array_compact("items.category"))
    return pages.select(
        shelf_path(".html").alias("rel_path"),
        "user_id",
        display.shelf_anchor().alias("anchor"),
        transform(
            categories, lambda category: to_display_text(category.feed_category)
        ).alias("headings"),
        flatten("items.links").alias("links"),
    )


def run_user_shelves(
    spark: SparkSession, data_dir: str, site: SiteSettings = defaults.SITE
) -> DataFrame:
    """Return each user's feeds nested by category, along with their most recent stars."""
    return build_user_shelves(ReaderTables.from_folder(spark, data_dir), site)


def run_shelf_pages(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = defaults.SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one page per shelf and return the written pages with their headings and links."""
    tables = ReaderTables.from_folder(spark, data_dir)
    records = materialize(shelf_records(tables, site))
    pages_dir = resolve_output_folder(spark, "pages", output_dir)
    written = write_shelf_pages(records, tables.icons, site, pages_dir)
    html = read_texts(written).withColumnRenamed("text", "html")
    # Spark underestimates the pages' size because it only sees their paths. Keep them on the
    # left side of a left join, which is never broadcast.
    pages = html.join(build_page_contents(records, site), "rel_path", "left")
    return pages.select("user_id", "anchor", "headings", "links", "html")
