"""Tests for the CLI commands and their environment-based settings."""

import os
import re
import signal
from pathlib import Path

import pytest

from feedlens import cli
from feedlens.environment import Environment
from feedlens.settings import Limits, SettingsError
from feedlens.streaming import refresh
from tests.samples import (
    append_rows,
    make_entry,
    md5,
    read_tree,
    make_small_reader_tables,
    utc,
    write_tables,
    write_tree,
)


@pytest.fixture
def command(spark, small_dir, tmp_path, monkeypatch):
    """Yield a CLI runner for the small test site. Keyword arguments override its settings."""
    defaults = {"APP_URL": "https://reader.example", "DATA_DIR": small_dir}
    defaults |= {
        f"{name.upper()}_DIR": str(tmp_path / name)
        for name in ("public", "store", "state")
    }

    def run(*args: str, **overrides: str) -> int:
        monkeypatch.setattr(
            Environment, "of_process", lambda _: Environment(defaults | overrides)
        )
        return cli.main(args)

    handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    yield run
    for signum, handler in handlers.items():
        signal.signal(signum, handler)


def test_default_command_builds_site(command, tmp_path):
    assert command() == cli.OK
    assert sorted(os.listdir(tmp_path / "public")) == [
        "about.html",
        "data.json",
        "index.html",
    ]


def test_published_releases_can_be_listed_and_rolled_back(command, tmp_path, capsys):
    settings = {
        f"{name.upper()}_DIR": str(tmp_path / name) for name in ("releases", "manifest")
    }
    first_release_dir = write_tree(tmp_path / "first", {"old.html": b"1"})
    assert command("sync", first_release_dir, "--full-scan", **settings) == cli.OK
    assert command("rollback", **settings) == cli.REFUSED
    assert command("publish", **settings) == cli.OK
    assert read_tree(tmp_path / "releases" / "live") == read_tree(tmp_path / "public")
    assert (
        "release 2 is live: added 3, changed 0, unchanged 0" in capsys.readouterr().out
    )
    assert command("rollback", **settings) == command("releases", **settings) == cli.OK
    assert capsys.readouterr().out.splitlines()[-2:] == ["1 (live)", "2"]
    assert read_tree(tmp_path / "releases" / "live") == {"old.html": b"1"}


def test_sync_can_use_inventory_instead_of_listing(command, tmp_path, capsys):
    public_dir = write_tree(tmp_path / "public", {"known": b"1", "new": b"2"})
    inventory = {
        "remote_objects": [("known", md5(b"1"), 1, utc("2025-01-01"), None, None)]
    }
    assert (
        command(
            "sync",
            public_dir,
            "--inventory",
            write_tables(tmp_path / "data", inventory),
        )
        == cli.OK
    )
    assert "uploaded 1, skipped 1, deleted 0" in capsys.readouterr().out


def test_loop_consumes_single_change_log_becomes_healthy_and_stops_on_sigterm(
    command, tmp_path, monkeypatch, capsys
):
    publish_site = refresh.publish_site

    def publish_with_sigterm(*args):
        signal.raise_signal(signal.SIGTERM)
        publish_site(*args)

    monkeypatch.setattr(refresh, "publish_site", publish_with_sigterm)
    assert command("healthcheck") == cli.UNHEALTHY
    change_log = {"entry_changes": [(1, "insert", *make_entry(77, 100, True))]}
    for name, rows in (make_small_reader_tables() | change_log).items():
        append_rows(tmp_path / "data", name, rows)
    assert command("loop", DATA_DIR=str(tmp_path / "data")) == cli.OK
    stored_files = read_tree(tmp_path / "store")
    assert sorted(stored_files) == ["about.html", "data.json", "index.html"]
    assert b"post 77" in stored_files["index.html"]
    assert command("healthcheck") == cli.OK
    assert re.search(
        r"site is healthy; last success: \d+ s ago", capsys.readouterr().out
    )
    assert command("healthcheck", "--as-of", "2200-01-01T00:00Z") == cli.UNHEALTHY


def test_jobs_can_be_listed_and_run(command, spark, tmp_path, capsys):
    assert command("jobs") == cli.OK
    assert "user_summary" in capsys.readouterr().out
    assert command("run", "user_summary", "--save", str(tmp_path / "rows")) == cli.OK
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3


def test_command_preserves_existing_spark_config(command, spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    command("healthcheck")
    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [
        name for name in cli.discover_jobs() if f"| `{name}` |" not in job_docs
    ] == []


@pytest.mark.parametrize(
    ("name", "settings", "complaint"),
    [
        ("build", {"APP_URL": " "}, "missing settings: APP_URL"),
        ("build", {"DATA_DIR": ""}, "missing settings: DB_URL, STAGE_DIR or DATA_DIR"),
        (
            "build",
            {"NUM_RECENTLY_ADDED_FEEDS": "-1"},
            "NUM_RECENTLY_ADDED_FEEDS must be",
        ),
        (
            "publish",
            {"STORE_DIR": ""},
            "S3_BUCKET, S3_ACCESS_KEY_ID, S3_SECRET_ACCESS_KEY",
        ),
        (
            "healthcheck",
            {"REFRESH_INTERVAL_SECONDS": "1.5"},
            "REFRESH_INTERVAL_SECONDS must be",
        ),
    ],
)
def test_invalid_settings_are_rejected_and_named_in_error(
    command, tmp_path, caplog, name, settings, complaint
):
    assert command(name, **settings) == cli.REFUSED
    assert complaint in caplog.text
    assert not (tmp_path / "public").exists()


def test_environment_variables_override_settings_file(tmp_path, monkeypatch):
    lines = [
        "# CHAT_URL=https://off.example",
        'export APP_URL="https://reader.example/?a=b#c"  # the reader',
        "NUM_USER_STARRED_ENTRIES=3",
        "NUM_RECENTLY_ADDED_FEEDS = 4 # a short list",
        "S3_DELETE_ORPHANS='No'",
        "S3_HTML_CACHE_CONTROL=public, max-age=5",
    ]
    (tmp_path / "settings").write_text("\n".join(lines))
    monkeypatch.setenv("NUM_USER_STARRED_ENTRIES", "7")
    env = Environment.of_process(str(tmp_path / "settings"))
    assert (env.site().app_url, env.site().chat_url) == (
        "https://reader.example/?a=b#c",
        None,
    )
    assert env.site().limits == Limits(new_feeds=4, user_stars=7)
    assert env.sync().page_cache_control == "public, max-age=5"
    assert not env.sync().delete_orphans


def test_postgres_connection_string_is_converted_to_jdbc_url():
    # These are dummy credentials for this test.
    url = "postgres://made-up:p%40ss@db.example:5432/reader?sslmode=disable"
    database = Environment({"DB_URL": url}).database()
    assert database.url == "jdbc:postgresql://db.example:5432/reader?sslmode=disable"
    assert database.options == {"user": "made-up", "password": "p@ss"}
    with pytest.raises(SettingsError, match="DB_URL"):
        Environment({}).database()
