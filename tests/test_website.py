"""Tests for the site data export, user shelves, HTML pages and OPML files."""

import json
from dataclasses import replace
from pathlib import Path
from xml.etree import ElementTree

import pytest

from feedlens.defaults import SITE
from feedlens.settings import Limits
from feedlens.sources.tables import ReaderTables
from feedlens.storage.documents import INLINE_BYTES_SETTING
from feedlens.storage.ranges import PIECE_BYTES_SETTING
from feedlens.website import export, opml, shelves, sql
from tests.comparing import assert_matches_sql, collect_rows, query_duckdb
from tests.expected_site import (
    PageParser,
    parsed,
    shelf_links,
    build_expected_document,
    index_site_items,
)
from tests.samples import feed


def test_export_overwrites_previous_output_and_includes_all_items(
    spark, small_dir, messy_dir, tmp_path
):
    export.export_site_data(
        ReaderTables.from_folder(spark, small_dir), SITE, str(tmp_path)
    )
    records_df = export.run_site_data_export(spark, messy_dir, output_dir=tmp_path)
    assert_matches_sql(records_df, messy_dir, sql.EXPORTED_RECORDS)
    exported_items = {
        (part_file.parent.name, record["item_key"]): record["item"]
        for part_file in tmp_path.glob("*/*")
        for record in map(parsed, part_file.read_bytes().splitlines())
    }
    assert exported_items == index_site_items(build_expected_document(messy_dir))


def test_user_shelves_nest_categories_feeds_and_stars(spark, small_dir):
    shelves_df = shelves.run_user_shelves(
        spark, small_dir, replace(SITE, limits=Limits(user_stars=2))
    )
    actual_df = shelves_df.selectExpr(
        "user_id",
        "name",
        "transform(feed_categories, c -> struct(c.title, c.id, c.feeds.feed_id))",
        "stars.entry_title",
    )
    assert actual_df.collect() == [
        (2, "Bo", [("tech", 20, [103, 104, 104])], ["post 7", "post 6"]),
        (
            1,
            "ada",
            [("news", 10, [101]), ("tech", 11, [100, 102])],
            ["post 3", "post 2"],
        ),
        (4, "dee", [(None, None, [105])], []),
        (None, None, [(None, None, [106])], ["post 9"]),
        (9, None, [], ["post 8"]),
    ]


def test_writes_one_page_per_shelf_regardless_of_size(
    spark, messy_dir, tmp_path, configure
):
    configure(INLINE_BYTES_SETTING, 15_000)
    configure(PIECE_BYTES_SETTING, 5000)
    pages = collect_rows(shelves.run_shelf_pages(spark, messy_dir, output_dir=tmp_path))
    expected_shelves = dict(build_expected_document(messy_dir)["user_data"])
    assert len(pages) == len(expected_shelves)
    assert max(len(page["html"]) for page in pages) > 15_000
    written_html = sorted(path.read_text("utf-8") for path in tmp_path.rglob("*.html"))
    assert sorted(page["html"] for page in pages) == written_html
    for row in pages:
        shelf, page = expected_shelves[json.dumps(row["user_id"])], PageParser(
            row["html"]
        )
        titles = [
            category["feeds"][0]["feed_category"]
            for _, category in shelf["feed_categories"]
        ]
        assert [row["anchor"]] == page.anchors == [f"user-{shelf['name']}"]
        assert row["links"] == page.links == shelf_links(shelf)
        assert row["headings"] == list(map(str, titles))


def test_opml_lists_each_subscription_once_under_its_category_regardless_of_size(
    spark, data_dir, tmp_path, configure
):
    configure(INLINE_BYTES_SETTING, 6000)
    configure(PIECE_BYTES_SETTING, 4000)
    subscriptions = []
    for row in (
        opml.run_shelf_opml(spark, data_dir, tmp_path).orderBy("user_id").collect()
    ):
        document = (tmp_path / row.rel_path).read_bytes()
        assert (row.size_bytes, row.feeds) == (
            len(document),
            document.count(b" xmlUrl="),
        )
        for outline in ElementTree.fromstring(document).find("body"):
            category_title = None if outline.get("xmlUrl") else outline.get("text")
            subscriptions += [
                (row.user_id, category_title, node.get("xmlUrl"))
                for node in list(outline) or [outline]
            ]
    expected = query_duckdb(
        data_dir,
        """SELECT u.id, c.title, f.feed_url
           FROM feeds f JOIN users u ON u.id = f.user_id
           LEFT JOIN categories c ON c.id = f.category_id
           WHERE f.feed_url <> '' ORDER BY u.id, c.title, f.title, f.id""",
    )
    assert subscriptions == [tuple(row.values()) for row in expected]
