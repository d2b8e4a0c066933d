"""Expected site content built from the reference SQL, and parsers for the actual output."""

from __future__ import annotations

import json
from datetime import datetime
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

from feedlens.plans import sql
from tests.comparing import query_duckdb

SUBSCRIBE_URL = "https://reader.example.com/bookmarklet?uri="


class JsonPairs(list):
    """A JSON object as (name, value) pairs, preserving key order and duplicate keys."""

    def __getitem__(self, name):
        return dict(self)[name]


def parsed(text: str | bytes) -> JsonPairs:
    """Parse JSON text, decoding every object as `JsonPairs`."""
    return json.loads(text, object_pairs_hook=JsonPairs)


def find_field_values(item, field_name: str) -> list:
    """Recursively collect all values of a field in a parsed item, in document order."""
    if isinstance(item, tuple):
        return (
            [item[1]]
            if item[0] == field_name
            else find_field_values(item[1], field_name)
        )
    children = item if isinstance(item, list) else ()
    return [
        value for child in children for value in find_field_values(child, field_name)
    ]


def build_expected_document(data_dir: str, *changed_tables: str) -> JsonPairs:
    """Build the expected data.json for `data_dir`, applying the change logs of `changed_tables`."""

    def query_records(query: str, order_by: str = "") -> list[JsonPairs]:
        if changed_tables:
            query = sql.with_changes_applied(query, *changed_tables)
        return [
            JsonPairs(
                (name, str(value) if isinstance(value, datetime) else value)
                for name, value in row.items()
                if name not in ("position", "entry_id", "icon_id")
            )
            for row in query_duckdb(data_dir, f"FROM ({query}) ORDER BY {order_by}")
        ]

    feeds = query_records(
        sql.FEED_CATALOG, "user_name, feed_category, feed_title, feed_id, icon_id"
    )
    stars = query_records(sql.USER_TOP_STARS, "user_id, starred_order")

    def build_shelf(user_id: int | None) -> JsonPairs:
        user_feeds, user_stars = (
            [r for r in records if r["user_id"] == user_id]
            for records in (feeds, stars)
        )
        categories = JsonPairs()
        for title, category_feeds in groupby(user_feeds, itemgetter("feed_category")):
            category_feeds = list(category_feeds)
            category = JsonPairs(
                [
                    ("id", category_feeds[-1]["feed_category_id"]),
                    ("feeds", category_feeds),
                ]
            )
            categories.append((_to_json_key(title), category))
        name = user_feeds[0]["user_name"] if user_feeds else None
        return JsonPairs(
            [("name", name), ("feed_categories", categories), ("stars", user_stars)]
        )

    user_ids = dict.fromkeys(record["user_id"] for record in feeds + stars)
    sections = {
        "new_feeds": query_records(sql.RECENT_FEEDS, "position"),
        "new_stars": query_records(sql.RECENT_STARS, "position"),
        "users": query_records(sql.USER_SUMMARY, "user_name, user_id"),
        "user_data": JsonPairs(
            (_to_json_key(user_id), build_shelf(user_id)) for user_id in user_ids
        ),
    }
    return JsonPairs(sections.items())


def index_site_items(document: JsonPairs) -> dict[tuple[str, str], JsonPairs]:
    """Index a document's items by (section, item key)."""
    items = {("user_data", key): shelf for key, shelf in document["user_data"]}
    items |= {("users", str(user["user_id"])): user for user in document["users"]}
    for section in ("new_feeds", "new_stars"):
        items |= {
            (section, str(n)): item for n, item in enumerate(document[section], 1)
        }
    return items


def assert_rows_match_document(rows: list[dict], document: JsonPairs) -> None:
    """Assert that rows read back from data.json exactly match the document's items."""
    items = index_site_items(document)
    assert sorted((row["section"], row["item_key"]) for row in rows) == sorted(items)
    for row in rows:
        item = items[row["section"], row["item_key"]]
        assert parsed(row["item"]) == item
        assert (
            row["user_name"]
            == item["name" if row["section"] == "user_data" else "user_name"]
        )
        assert row["feed_urls"] == find_field_values(item, "feed_url")
        assert row["entry_urls"] == find_field_values(item, "entry_url")


def item_links(record: JsonPairs) -> list[str]:
    """Return the two links in the list item for a feed or star."""
    second_link = dict(record).get("entry_url", f"{SUBSCRIBE_URL}{record['feed_url']}")
    return [str(record["site_url"]), str(second_link)]


def shelf_links(shelf: JsonPairs) -> list[str]:
    """Return the links in a shelf's list items, in page order."""
    feeds = [
        record
        for _, category in shelf["feed_categories"]
        for record in category["feeds"]
    ]
    return [link for record in shelf["stars"] + feeds for link in item_links(record)]


class PageParser(HTMLParser):
    """Extract a page's anchors, list item links and list item text, asserting balanced tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.anchors = []
        self.links = []
        self.items = []
        self._open = []
        self.feed(html)
        assert not self._open

    def handle_starttag(self, tag, attrs):
        if tag == "h2" and attrs:
            self.anchors.append(dict(attrs)["id"])
        if tag == "a" and "li" in self._open:
            self.links.append(dict(attrs)["href"])
        if tag == "li":
            self.items.append("")
        if tag not in ("img", "link", "meta"):
            self._open.append(tag)

    def handle_endtag(self, tag):
        assert self._open.pop() == tag

    def handle_data(self, data):
        if "li" in self._open:
            self.items[-1] += data


def _to_json_key(value) -> str:
    return "null" if value is None else str(value)
