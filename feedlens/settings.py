"""Validated settings for the build, publish and refresh jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

BLANK_ICON = "data:,"
REFRESH_INTERVAL_SECONDS = 3600


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


def require_non_negative_int(name: str, value: object) -> None:
    """Refuse anything but a non-negative integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 0:
        raise SettingsError(f"{name} must be a non-negative integer, not {value!r}")


def require_non_empty(**values: object) -> None:
    """Raise a single SettingsError listing all empty settings, if there are any."""
    missing = [name for name, value in values.items() if not str(value or "").strip()]
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")


@dataclass(frozen=True)
class Limits:
    """Maximum lengths of the site's three "most recent" lists."""

    new_feeds: int = 20
    new_stars: int = 20
    user_stars: int = 10

    def __post_init__(self) -> None:
        for limit in fields(self):
            require_non_negative_int(limit.name, getattr(self, limit.name))


@dataclass(frozen=True)
class SiteSettings:
    """Content and link settings for the generated pages.

    `app_url` is the feed reader that subscribe links open. Feed URLs are inserted into those links
    unencoded unless `encode_subscribe_links` is set. If `stylesheet_url` or `icon_url` is unset,
    the build links to the default file when it exists in the site's folder.
    """

    app_url: str
    chat_url: str | None = None
    title: str = "feedlens"
    stylesheet_url: str | None = None
    icon_url: str | None = None
    limits: Limits = Limits()
    default_icon: str = BLANK_ICON
    encode_subscribe_links: bool = False

    def __post_init__(self) -> None:
        require_non_empty(app_url=self.app_url)


@dataclass(frozen=True)
class SyncSettings:
    """Object store destination and HTTP headers for synced files.

    `extra_types` maps additional extensions, such as ".txt", to content types. If `acl` is unset,
    no ACL is sent, because buckets with ACLs disabled reject requests that include one.
    If `manifest_dir` is set, a scan hashes only changed files, unless `full_scan` is enabled.
    """

    prefix: str = ""
    acl: str | None = None
    delete_orphans: bool = True
    page_cache_control: str = "public, max-age=300"
    asset_cache_control: str = "public, max-age=3600"
    extra_types: Mapping[str, str] = field(default_factory=dict)
    manifest_dir: str | None = None
    full_scan: bool = False

    @property
    def key_start(self) -> str:
        """The normalized key prefix, with a trailing slash; empty for the whole bucket."""
        folder = self.prefix.strip("/")
        return folder and f"{folder}/"


@dataclass(frozen=True)
class BucketSettings:
    """Connection settings and credentials for an S3-compatible bucket."""

    bucket: str
    access_key_id: str = field(repr=False)
    secret_access_key: str = field(repr=False)
    endpoint_url: str | None = None
    region: str = "us-east-1"

    def __post_init__(self) -> None:
        require_non_empty(
            bucket=self.bucket,
            access_key_id=self.access_key_id,
            secret_access_key=self.secret_access_key,
        )
