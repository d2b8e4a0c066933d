"""Tests for the batch reports on reading activity, stars, history and refreshes."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from feedlens.plans import (
    activity,
    articles,
    digest,
    history,
    hygiene,
    popularity,
    refreshes,
    sql,
)
from feedlens.settings import SettingsError
from feedlens.sources.tables import read_tables
from tests.comparing import assert_matches_sql, collect_column, job_name, query_duckdb
from tests.samples import make_entry, feed, utc, write_tables

REFERENCE_SQL = {
    activity.run_feed_cadence: sql.FEED_CADENCE,
    activity.run_reader_retention: sql.READER_RETENTION,
    activity.run_reading_rollup: sql.READING_ROLLUP,
    articles.run_early_starrers: sql.EARLY_STARRERS,
    articles.run_missed_stars: sql.MISSED_STARS,
    articles.run_shared_stars: sql.SHARED_STARS,
    digest.run_weekly_digest: sql.WEEKLY_DIGEST,
    history.run_entries_merge: sql.MERGED_ENTRIES,
    history.run_subscription_churn: sql.SUBSCRIPTION_CHURN,
    history.run_subscription_history: sql.SUBSCRIPTION_HISTORY,
    history.run_subscriptions_as_of: sql.SUBSCRIPTIONS_AS_OF,
    hygiene.run_duplicate_entries: sql.DUPLICATE_ENTRIES,
    hygiene.run_duplicate_subscriptions: sql.DUPLICATE_SUBSCRIPTIONS,
    hygiene.run_icon_audit: sql.ICON_AUDIT,
    popularity.run_category_directory: sql.CATEGORY_DIRECTORY,
    popularity.run_popular_feeds: sql.POPULAR_FEEDS,
    popularity.run_top_authors: sql.TOP_AUTHORS,
    popularity.run_trending_feeds: sql.TRENDING_FEEDS,
    refreshes.run_refresh_healthcheck: sql.REFRESH_HEALTH,
    refreshes.run_refresh_outages: sql.REFRESH_OUTAGES,
    refreshes.run_refresh_reliability: sql.REFRESH_RELIABILITY,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_report_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


def test_healthcheck_compares_exact_age_but_reports_whole_seconds(spark, tmp_path):
    runs = [
        ("at the limit", utc("2025-01-01 10:00"), True, None),
        ("failed since", utc("2025-01-01 09:00"), True, None),
        ("failed since", utc("2025-01-01 11:59"), False, None),
        ("just beyond", utc("2025-01-01 09:59:59.5"), True, None),
        ("never", None, None, utc("2025-01-01 11:00")),
        ("time traveller", utc("2025-01-01 12:00:01.5"), True, None),
    ]
    data_dir = write_tables(tmp_path, {"refresh_runs": runs})
    health_df = refreshes.run_refresh_healthcheck(
        spark, data_dir, utc("2025-01-01 12:00")
    )
    assert health_df.orderBy("job").select("age_seconds", "healthy").collect() == [
        (7200, True),
        (10800, False),
        (7200, False),
        (None, False),
        (-1, True),
    ]


def test_healthcheck_rejects_non_integer_interval(spark, small_dir):
    with pytest.raises(SettingsError, match="interval_seconds"):
        refreshes.run_refresh_healthcheck(spark, small_dir, interval_seconds=1.5)


def test_merge_handles_out_of_order_and_overlapping_batches(spark, messy_dir, tmp_path):
    entries_df, changes_df = read_tables(spark, messy_dir, "entries", "entry_changes")
    history.EntryStore(spark, tmp_path).create(entries_df)
    for batch_filter in (
        "change_id >= 250",
        "change_id < 100",
        "change_id between 50 and 300",
    ):
        history.EntryStore(spark, tmp_path).merge(changes_df.where(batch_filter))
    merged_df = history.EntryStore(spark, tmp_path).read()
    assert_matches_sql(merged_df, messy_dir, sql.MERGED_ENTRIES)


def test_uncommitted_merge_leaves_entries_unchanged(
    spark, messy_dir, tmp_path, monkeypatch
):
    entries_df, changes_df = read_tables(spark, messy_dir, "entries", "entry_changes")
    store = history.EntryStore(spark, tmp_path)
    store.create(entries_df)
    with monkeypatch.context() as patch:
        patch.setattr(store.state, "commit", lambda: None)
        store.merge(changes_df)
    assert_matches_sql(
        store.read().drop("last_change_id"), messy_dir, "SELECT * FROM entries"
    )
    store.merge(changes_df)
    assert_matches_sql(store.read(), messy_dir, sql.MERGED_ENTRIES)


def test_subscription_history_is_idempotent(spark, messy_dir, tmp_path):
    history.run_subscription_history(spark, messy_dir, tmp_path)
    rerun_df = history.run_subscription_history(spark, messy_dir, tmp_path)
    assert_matches_sql(rerun_df, messy_dir, sql.SUBSCRIPTION_HISTORY)


def test_net_churn_reconciles_with_subscription_counts(spark, messy_dir):
    def count_subscriptions(table: str) -> Counter:
        rows = query_duckdb(
            messy_dir, f"SELECT feed_url FROM {table} WHERE feed_url <> ''"
        )
        return Counter(row["feed_url"] for row in rows)

    counts = count_subscriptions("feeds")
    for row in history.run_subscription_churn(spark, messy_dir).collect():
        counts[row.feed_url] += row.net
    assert counts == count_subscriptions(f"({sql.MERGED_FEEDS})")


def test_digest_archive_overwrites_only_selected_weeks(spark, tmp_path):
    def write_and_read_archive(
        name: str, star_times: dict[int, str], weeks=()
    ) -> list[str]:
        stars = [
            make_entry(entry_id, 1, True, changed=starred_at)
            for entry_id, starred_at in star_times.items()
        ]
        data_dir = write_tables(
            tmp_path / name, {"feeds": [feed(1, 1)], "entries": stars}
        )
        tables = read_tables(spark, data_dir, "entries", "feeds")
        digest.write_digest_archive(*tables, str(tmp_path / "archive"), weeks)
        archive_df = digest.read_digest_archive(spark, str(tmp_path / "archive"))
        return collect_column(archive_df.orderBy("week_start"), "url")

    write_and_read_archive(
        "before", {1: "2024-03-03 23:59", 2: "2024-03-04", 3: "2024-03-11"}
    )
    first_week_path = Path(
        tmp_path, "archive", digest.WEEK_FILE_TEMPLATE % "2024-02-26"
    )
    original_mtime = first_week_path.stat().st_mtime_ns
    weeks = [date(2024, 3, 6), date(2024, 3, 11)]
    assert write_and_read_archive(
        "after", {4: "2024-03-01", 5: "2024-03-10"}, weeks
    ) == ["/posts/1", "/posts/5"]
    assert first_week_path.stat().st_mtime_ns == original_mtime
