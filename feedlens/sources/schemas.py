"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_FEED_FIELDS = dict(
    user_id=LONG, category_id=LONG, title=STRING, feed_url=STRING, site_url=STRING
)
_ENTRY_FIELDS = dict(
    feed_id=LONG,
    starred=BOOLEAN,
    author=STRING,
    title=STRING,
    url=STRING,
    published_at=TIMESTAMP,
    changed_at=TIMESTAMP,
)

SCHEMAS = {
    "users": _build_schema(id=LONG, username=STRING),
    "categories": _build_schema(id=LONG, user_id=LONG, title=STRING),
    "feeds": _build_schema(id=LONG, **_FEED_FIELDS),
    "entries": _build_schema(id=LONG, **_ENTRY_FIELDS),
    "feed_icons": _build_schema(feed_id=LONG, icon_id=LONG),
    "icons": _build_schema(id=LONG, mime_type=STRING, content=BINARY),
    "feed_changes": _build_schema(
        change_id=LONG, op=STRING, feed_id=LONG, **_FEED_FIELDS, changed_at=TIMESTAMP
    ),
    "entry_changes": _build_schema(
        change_id=LONG, op=STRING, entry_id=LONG, **_ENTRY_FIELDS
    ),
    "site_files": _build_schema(rel_path=STRING, content=BINARY),
    "remote_objects": _build_schema(
        object_key=STRING,
        etag=STRING,
        size_bytes=LONG,
        last_modified=TIMESTAMP,
        content_type=STRING,
        cache_control=STRING,
    ),
    "refresh_runs": _build_schema(
        job=STRING, finished_at=TIMESTAMP, ok=BOOLEAN, started_at=TIMESTAMP
    ),
}

# Primary keys of the feed reader's tables. All other columns are nullable, and foreign keys may
# reference rows that don't exist.
READER_PRIMARY_KEYS = {
    "users": ("id",),
    "categories": ("id",),
    "feeds": ("id",),
    "entries": ("id",),
    "feed_icons": ("feed_id", "icon_id"),
    "icons": ("id",),
}
