"""CLI settings, read from environment variables."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from pathlib import Path
from urllib.parse import unquote, urlsplit

from feedlens.settings import (
    REFRESH_INTERVAL_SECONDS,
    BucketSettings,
    Limits,
    SettingsError,
    SiteSettings,
    SyncSettings,
    require_non_empty,
)
from feedlens.sources.database import Database

# Matches a NAME=value line in an env file, with optional quotes and an optional trailing comment.
ENV_LINE_PATTERN = re.compile(
    r"""\s*(?:export\s+)?(\w+)\s*=\s*(["']?)(.*?)\2(?:\s+#.*)?\s*"""
)

# Values that enable a boolean setting; any other value disables it.
TRUTHY_VALUES = ("1", "true", "yes", "on")

# MIME types for other common site files. Hardcoded rather than looked up on the host, so that
# results are consistent across executors.
COMMON_MIME_TYPES = {
    ".atom": "application/atom+xml",
    ".avif": "image/avif",
    ".csv": "text/csv",
    ".gif": "image/gif",
    ".htm": "text/html",
    ".jpeg": "image/jpeg",
    ".jpg": "image/jpeg",
    ".md": "text/markdown",
    ".mjs": "text/javascript",
    ".mp3": "audio/mpeg",
    ".mp4": "video/mp4",
    ".pdf": "application/pdf",
    ".rss": "application/rss+xml",
    ".txt": "text/plain",
    ".wasm": "application/wasm",
    ".webmanifest": "application/manifest+json",
    ".webp": "image/webp",
    ".woff": "font/woff",
    ".woff2": "font/woff2",
    ".xml": "application/xml",
    ".zip": "application/zip",
}


class Environment:
    """Environment variables, with blank values treated as unset. See the README for the names."""

    def __init__(self, variables: Mapping[str, str]) -> None:
        self._values = {
            name: value.strip() for name, value in variables.items() if value.strip()
        }

    @classmethod
    def of_process(cls, env_file: str) -> Environment:
        """Load `env_file` if it exists, then override its values with the process environment."""
        lines = (
            Path(env_file).read_text("utf-8").splitlines()
            if os.path.isfile(env_file)
            else []
        )
        file_values = {
            match[1]: match[3]
            for match in map(ENV_LINE_PATTERN.fullmatch, lines)
            if match
        }
        return cls(file_values | dict(os.environ))

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return a variable's value, or `default` if it is unset."""
        return self._values.get(name, default)

    def require(self, *names: str) -> list[str]:
        """Return the values of required variables, raising an error if any is unset."""
        values = {name: self.get(name) for name in names}
        require_non_empty(**values)
        return list(values.values())

    def interval_seconds(self) -> int:
        """Return the refresh interval in seconds."""
        return self._count("REFRESH_INTERVAL_SECONDS", REFRESH_INTERVAL_SECONDS)

    def site(self) -> SiteSettings:
        """Return the site's display and link settings."""
        limits = Limits(
            new_feeds=self._count("NUM_RECENTLY_ADDED_FEEDS", Limits.new_feeds),
            new_stars=self._count("NUM_RECENT_STARRED_ENTRIES", Limits.new_stars),
            user_stars=self._count("NUM_USER_STARRED_ENTRIES", Limits.user_stars),
        )
        overrides = self._those_set(
            chat_url="CHAT_URL",
            title="SITE_TITLE",
            stylesheet_url="STYLESHEET_URL",
            icon_url="SITE_ICON_URL",
            default_icon="DEFAULT_ICON",
        )
        return SiteSettings(*self.require("APP_URL"), limits=limits, **overrides)

    def sync(self) -> SyncSettings:
        """Return the settings for syncing files to the store."""
        overrides = self._those_set(
            prefix="S3_PREFIX",
            acl="S3_ACL",
            page_cache_control="S3_HTML_CACHE_CONTROL",
            asset_cache_control="S3_ASSET_CACHE_CONTROL",
            manifest_dir="MANIFEST_DIR",
        )
        delete_orphans = self.get("S3_DELETE_ORPHANS", "true").lower() in TRUTHY_VALUES
        return SyncSettings(
            delete_orphans=delete_orphans, extra_types=COMMON_MIME_TYPES, **overrides
        )

    def bucket(self) -> BucketSettings:
        """Return the settings for the target S3 bucket."""
        required = self.require("S3_BUCKET", "S3_ACCESS_KEY_ID", "S3_SECRET_ACCESS_KEY")
        overrides = self._those_set(endpoint_url="S3_ENDPOINT_URL", region="S3_REGION")
        return BucketSettings(*required, **overrides)

    def database(self) -> Database:
        """Return the feed reader's database, from a JDBC URL or a postgres:// connection string."""
        (url,) = self.require("DB_URL")
        parsed_url = urlsplit(url)
        if parsed_url.scheme not in ("postgres", "postgresql"):
            return Database(url)
        credentials = {"user": parsed_url.username, "password": parsed_url.password}
        base_url = parsed_url._replace(
            scheme="postgresql", netloc=parsed_url.netloc.rpartition("@")[2]
        )
        options = {name: unquote(value) for name, value in credentials.items() if value}
        return Database(f"jdbc:{base_url.geturl()}", options)

    def _those_set(self, **env_var_by_field: str) -> dict[str, str]:
        return {
            field: self.get(name)
            for field, name in env_var_by_field.items()
            if self.get(name)
        }

    def _count(self, name: str, default: int) -> int:
        raw_value = self.get(name, str(default))
        if not raw_value.isdecimal():
            raise SettingsError(
                f"{name} must be a non-negative integer, not {raw_value!r}"
            )
        return int(raw_value)
