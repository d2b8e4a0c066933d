"""Tests for staging exports, extracting from a database and importing other groups' dumps."""

import json
from math import ceil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from feedlens.sources import dumps, sql
from feedlens.sources.schemas import READER_PRIMARY_KEYS
from feedlens.sources.tables import ReaderTables, read_table
from feedlens.storage.table_set import TableSet
from tests.comparing import assert_matches_sql
from tests.samples import make_small_reader_tables, write_tables


def assert_tables_match_source(tables: ReaderTables, data_dir: str) -> None:
    for name in READER_PRIMARY_KEYS:
        assert_matches_sql(getattr(tables, name), data_dir, f"FROM {name}")


def write_exports_with_users(export_dir: Path, **columns) -> str:
    write_tables(export_dir, make_small_reader_tables())
    pq.write_table(pa.table(columns), export_dir / "users.parquet" / "000.parquet")
    return str(export_dir)


def make_dump(feeds, name="ada") -> bytes:
    user_record = {
        "name": name,
        "feed_categories": {"null": {"id": None, "feeds": feeds}},
        "stars": 5,
    }
    return json.dumps(
        {"users": "ignored", "user_data": {"1": user_record}}, indent=2
    ).encode()


# Synthetic dumps that are intentionally malformed.
BAD_DUMPS = {
    "empty": b"",
    "cut off": make_dump([{"feed_id": 1}])[:-3],
    "two objects": make_dump([]) + b" {}",
    "two listed objects": make_dump([]) + b", {}",
    "stray bracket": make_dump([]) + b"]",
    "in a list": b"[" + make_dump([]) + b"]",
    "not utf8": make_dump([], "@").replace(b"@", b"\xff"),
    "single quotes": b"{'user_data': {}}",
    "no user data": b"{}",
    "null user data": b'{"user_data": null}',
    "listed user data": b'{"user_data": []}',
    "text for a shelf": b'{"user_data": {"1": ""}}',
    "numeric name": make_dump([], 5),
    "feeds in an object": make_dump({}),
    "number for a feed": make_dump([{"feed_id": 1}, 2]),
    "text id": make_dump([{"feed_id": "1"}]),
    "fractional id": make_dump([{"feed_id": 1.5}]),
    "nested title": make_dump([{"feed_title": ["a"]}]),
    "boolean address": make_dump([{"feed_url": True}]),
}


def test_dumps_are_fully_imported_or_quarantined(spark, tmp_path):
    duplicate_feed = {
        "feed_id": 2**40,
        "feed_title": 'é "🙂"\n',
        "feed_url": "",
        "extra": [1],
    }
    valid_dumps = {
        "full": make_dump([duplicate_feed, duplicate_feed, {}]),
        "hollow": b'{"user_data": {"1": null, "2": {"feed_categories": {"a": null, "b": {}}}}}\n',
    }
    dump_files = [
        (f"{site}/data.json", content)
        for site, content in (valid_dumps | BAD_DUMPS).items()
    ]
    ignored_files = [
        (path, b"") for path in ("data.json", "a/b/data.json", "a/DATA.json")
    ]
    data_dir = write_tables(
        tmp_path / "data", {"site_files": dump_files + ignored_files}
    )
    result_df = dumps.run_dump_import(spark, data_dir, tmp_path / "import")

    common_fields = ("full", True, "1", "ada", "null")
    assert result_df.where("ok").orderBy("feed_id").collect() == [
        (*common_fields, None, None, None),
        *[(*common_fields, 2**40, 'é "🙂"\n', "")] * 2,
    ]
    assert sorted(result_df.where("not ok").collect()) == [
        (site, False, *[None] * 6) for site in sorted(BAD_DUMPS)
    ]
    quarantined_df = TableSet(spark, tmp_path / "import").read(dumps.QUARANTINE)
    assert dict(quarantined_df.select("site", "content").collect()) == BAD_DUMPS
