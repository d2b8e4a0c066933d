"""Column expressions for filtering publishable site files and deriving their HTTP headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    btrim,
    coalesce,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    regexp_extract,
    size,
    split,
    substring_index,
    try_element_at,
    when,
)

from feedlens.settings import SyncSettings

# Tool and OS artifacts that are never published. Matching is case-sensitive.
IGNORED_FOLDERS = (".git", "__pycache__")
IGNORED_FILES = (".DS_Store", "Thumbs.db")

# MIME types for core site files, and the fallback for unknown extensions.
SITE_MIME_TYPES = {
    ".css": "text/css; charset=utf-8",
    ".html": "text/html; charset=utf-8",
    ".js": "text/javascript; charset=utf-8",
    ".json": "application/json; charset=utf-8",
    ".png": "image/png",
    ".svg": "image/svg+xml",
    ".ico": "image/x-icon",
}
DEFAULT_MIME_TYPE = "application/octet-stream"

# Files with these extensions are rewritten on refresh, so they need a short browser cache TTL.
PAGE_EXTENSIONS = (".html", ".json")


def file_name(rel_path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(rel_path, "/", -1)


def is_publishable(rel_path: Column | str) -> Column:
    """Return false for ignored files and for any path under an ignored folder."""
    segments = split(rel_path, "/")
    folders = F.slice(segments, 1, size(segments) - 1)
    in_ignored_folder = arrays_overlap(folders, lit(list(IGNORED_FOLDERS)))
    return ~in_ignored_folder & ~file_name(rel_path).isin(*IGNORED_FILES)


def file_extension(rel_path: Column | str) -> Column:
    """Return the lowercase extension, including its dot. Leading dots don't start an extension."""
    name = ltrim(file_name(rel_path), lit("."))
    return lower(regexp_extract(name, r"\.[^.]*\z", 0))


def content_type(rel_path: Column | str, settings: SyncSettings) -> Column:
    """Return the Content-Type header. `SITE_MIME_TYPES` overrides `settings.extra_types`."""
    mime_types = {
        ext.lower(): mime_type for ext, mime_type in settings.extra_types.items()
    } | SITE_MIME_TYPES
    mime_type_map = map_from_arrays(
        lit(list(mime_types)), lit(list(mime_types.values()))
    )
    return coalesce(
        try_element_at(mime_type_map, file_extension(rel_path)), lit(DEFAULT_MIME_TYPE)
    )


def cache_control(rel_path: Column | str, settings: SyncSettings) -> Column:
    """Return the Cache-Control header for a page or static asset."""
    is_page = file_extension(rel_path).isin(*PAGE_EXTENSIONS)
    return when(is_page, settings.page_cache_control).otherwise(
        settings.asset_cache_control
    )


def unquote_etag(etag: Column | str) -> Column:
    """Strip an ETag's surrounding double quotes so it can be compared with an MD5 hex digest."""
    return btrim(etag, lit('"'))
