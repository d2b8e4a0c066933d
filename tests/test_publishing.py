"""Tests for planning, executing and auditing bucket syncs."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest

from feedlens.defaults import SITE, SYNC
from feedlens.publishing import audits, plan, sql
from feedlens.settings import BucketSettings, SettingsError, SyncSettings
from feedlens.storage.documents import INLINE_BYTES_SETTING, to_inline_files
from feedlens.storage.ranges import PIECE_BYTES_SETTING
from tests.comparing import assert_matches_sql, job_name
from tests.samples import md5, write_tree

REFERENCE_SQL = {
    audits.run_bucket_usage: sql.BUCKET_USAGE,
    audits.run_header_drift: sql.HEADER_DRIFT,
    audits.run_moved_objects: sql.MOVED_OBJECTS,
    audits.run_partial_publishes: sql.PARTIAL_PUBLISHES,
    audits.run_site_status: sql.SITE_STATUS,
    plan.run_orphan_objects: sql.ORPHAN_OBJECTS,
    plan.run_remote_listing: sql.REMOTE_LISTING,
    plan.run_sync_plan: sql.SYNC_PLAN,
    plan.run_sync_summary: sql.SYNC_SUMMARY,
}

PUBLISHED_FILES = {
    "index.html": b"same",
    "data.JSON": b"new",
    "EMPTY": b"",
    ".well-known/_x.css": b"x",
}
IGNORED_FILES = {".git/config": b"x", "img/.DS_Store": b"same"}
EXISTING_OBJECTS = {"site/index.html": b"same", "site/data.JSON": b"old"}
ORPHANED_OBJECTS = {
    "site/": b"",
    "site/a/b/old.html": b"x",
    "site/img/.DS_Store": b"same",
}
OBJECTS_OUTSIDE_PREFIX = {"site": b"x", "site2/keep.html": b"x"}
EXPECTED_OBJECTS = {
    f"site/{path}": content for path, content in PUBLISHED_FILES.items()
} | OBJECTS_OUTSIDE_PREFIX


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tree(tmp_path / "public", PUBLISHED_FILES | IGNORED_FILES)


def counts(result) -> tuple[int, int, int]:
    return result.uploaded, result.skipped, result.deleted


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_report_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize(("prefix", "start"), [("", ""), ("/", ""), ("//a/b/", "a/b/")])
def test_prefix_and_cache_control_are_configurable(spark, prefix, start):
    files_df = spark.sql(
        "select explode(array('a.css', 'b.html')) as rel_path, '' as content"
    )
    settings = SyncSettings(
        prefix, page_cache_control="brief", asset_cache_control="long"
    )
    manifest_df = plan.file_manifest(to_inline_files(files_df), settings)
    expected = [(f"{start}a.css", "long"), (f"{start}b.html", "brief")]
    assert manifest_df.select("object_key", "cache_control").collect() == expected


def test_bucket_settings_report_missing_fields_and_redact_secrets():
    # These are dummy credentials.
    with pytest.raises(SettingsError, match="bucket, secret_access_key"):
        BucketSettings("", "made-up-key", None)
    assert "made-up" not in repr(BucketSettings("b", "made-up-key", "made-up-secret"))
