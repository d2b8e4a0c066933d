"""Test that streaming jobs match their batch SQL regardless of batch boundaries and restarts."""

import os
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from feedlens.defaults import SYNC
from feedlens.operators.changes import ENTRY_LOG, FEED_LOG
from feedlens.settings import Limits
from feedlens.sources.tables import ReaderTables, read_stream, read_table
from feedlens.storage.scratch import ScratchFolder
from feedlens.storage.table_set import TableSet
from feedlens.streaming import (
    activity,
    health,
    new_feeds,
    reports,
    sql,
    star_events,
    top_stars,
)
from feedlens.streaming.job import PARTITIONS_SETTING
from tests.comparing import assert_matches_sql, collect_column, job_name
from tests.samples import (
    append_rows,
    make_entry,
    feed,
    make_messy_tables,
    make_small_reader_tables,
    utc,
    write_tables,
)

LOGS = ("feed_changes", "entry_changes", "refresh_runs")
REFERENCE_SQL = {
    activity.run_stream_hourly_activity: sql.HOURLY_ACTIVITY,
    activity.run_stream_reading_sessions: sql.READING_SESSIONS,
    health.run_stream_refresh_health: sql.FINAL_REFRESH_HEALTH,
    new_feeds.run_stream_new_feed_stars: sql.NEW_FEED_STARS,
    reports.run_stream_feed_catalog: sql.FINAL_FEED_CATALOG,
    reports.run_stream_recent_stars: sql.FINAL_RECENT_STARS,
    reports.run_stream_user_summary: sql.FINAL_USER_SUMMARY,
    star_events.run_stream_star_events: sql.STAR_EVENTS,
    top_stars.run_stream_user_top_stars: sql.FINAL_USER_TOP_STARS,
}
KEYED_JOBS = (
    activity.run_stream_hourly_activity,
    activity.run_stream_reading_sessions,
    new_feeds.run_stream_new_feed_stars,
    reports.run_stream_feed_catalog,
    reports.run_stream_user_summary,
    star_events.run_stream_star_events,
    top_stars.run_stream_user_top_stars,
)


@contextmanager
def stopping_around_commits():
    """Fail each micro-batch of each stage twice: just before its commit, then just after it."""
    attempts = Counter()

    def inject_failure(commit):
        def failing_commit(*args):
            attempts[batch := args[-1]] += 1
            if attempts[batch] > 1:
                commit(*args)
            raise InterruptedError("the job was stopped")

        return failing_commit

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ScratchFolder, "rename", inject_failure(ScratchFolder.rename))
        patch.setattr(TableSet, "commit", inject_failure(TableSet.commit))
        yield attempts


def run_with_restarts(run_job):
    """Call `run_job`, restarting it after each injected commit failure, and return its result."""
    with stopping_around_commits() as attempts:
        while True:
            try:
                result = run_job()
            except StreamingQueryException as error:
                assert (
                    "the job was stopped" in str(error) and max(attempts.values()) <= 2
                )
            else:
                assert set(attempts.values()) == {2}
                return result


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_single_batch_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_handles_late_data_and_commit_failures(spark, job, tmp_path, hot_groups):
    tables = make_messy_tables()
    state_dir = tmp_path / "state"
    input_dir = write_tables(
        tmp_path / "data", tables | {log: tables[log][::2] for log in LOGS}
    )
    assert_matches_sql(job(spark, input_dir, state_dir), input_dir, REFERENCE_SQL[job])
    for log in LOGS:
        append_rows(input_dir, log, tables[log][1::2])
    result_df = run_with_restarts(lambda: job(spark, input_dir, state_dir))
    assert_matches_sql(result_df, input_dir, REFERENCE_SQL[job])


def make_steady_reader_tables(num_users: int) -> dict[str, list[tuple]]:
    """Build tables with one feed and two starred entries per user.

    The change logs add one more of each per user, with users spaced eight minutes apart.
    """
    timestamps = [
        utc("2025-01-01") + timedelta(minutes=8 * user_id)
        for user_id in range(num_users)
    ]
    return make_small_reader_tables() | {
        "users": [(user_id, "name") for user_id in range(num_users)],
        "feeds": [feed(user_id, user_id) for user_id in range(num_users)],
        "entries": [
            make_entry(entry_id, entry_id // 2, True)
            for entry_id in range(2 * num_users)
        ],
        FEED_LOG.name: [
            (n, "insert", *feed(num_users + n, n), ts)
            for n, ts in enumerate(timestamps)
        ],
        ENTRY_LOG.name: [
            (n, "update", *make_entry(2 * num_users + n, n, True)[:-1], ts)
            for n, ts in enumerate(timestamps)
        ],
    }


def make_scattered_changes(num_users: int) -> dict[str, list[tuple]]:
    """Build follow-up changes for `make_steady_reader_tables`.

    For 100 users spread evenly over the ID range, insert a feed and move a starred entry to
    another feed.
    """
    changed_at = utc("2025-06-01")
    user_ids = range(0, num_users, num_users // 100)
    return {
        FEED_LOG.name: [
            (num_users + n, "insert", *feed(2 * num_users + n, n), changed_at)
            for n in user_ids
        ],
        ENTRY_LOG.name: [
            (num_users + n, "update", *make_entry(2 * n, n + 1, True)[:-1], changed_at)
            for n in user_ids
        ],
    }


def get_state_size_bytes(state_dir: Path) -> int:
    """Return the total size of logs and checkpoints, excluding Spark's periodic state snapshots."""
    files = (
        path
        for path in state_dir.rglob("*")
        if path.is_file() and ".zip" not in path.name
    )
    return sum(path.stat().st_size for path in files if "SSTs" not in path.parts)


@pytest.mark.parametrize("job", KEYED_JOBS, ids=job_name)
def test_bytes_written_per_batch_do_not_scale_with_state_size(spark, job, tmp_path):
    bytes_written = []
    for num_users in (500, 5000):
        tables = make_steady_reader_tables(num_users)
        changes = make_scattered_changes(num_users)
        run_dir = tmp_path / str(num_users)
        input_dir = write_tables(run_dir / "data", tables)
        state_dir = run_dir / "state"
        job(spark, input_dir, state_dir)
        size_before = get_state_size_bytes(state_dir)
        for log, rows in changes.items():
            append_rows(input_dir, log, rows)
            tables[log] += rows
        # Corrupt the base tables to verify that incremental batches never read them.
        for table_name in ("entries", "feeds"):
            Path(input_dir, f"{table_name}.parquet", "000.parquet").write_bytes(
                b"unreadable"
            )
        result_df = job(spark, input_dir, state_dir)
        bytes_written.append(get_state_size_bytes(state_dir) - size_before)
        assert_matches_sql(
            result_df, write_tables(run_dir / "whole", tables), REFERENCE_SQL[job]
        )
    assert 0 < bytes_written[1] < 1.25 * bytes_written[0]


def test_top_stars_looks_up_older_stars_only_when_buffer_is_exhausted(
    spark, tmp_path, monkeypatch
):
    def make_star(entry_id: int, starred: bool = True) -> tuple:
        return make_entry(
            entry_id, 100 + entry_id // 10, starred, f"{1950 + entry_id}-01-01"
        )

    tables = {
        "users": [(1, "ada"), (2, "Bo")],
        "feeds": [feed(n, 1) for n in range(100, 106)],
    }
    input_dir = write_tables(
        tmp_path / "data", tables | {"entries": list(map(make_star, range(60)))}
    )
    base_tables = ReaderTables.from_folder(spark, input_dir)
    change_ids = count()
    job = top_stars.LiveUserTopStars(
        base_tables, tmp_path / "state", Limits(user_stars=2)
    )
    monkeypatch.setattr(top_stars, "_up_to", lookup_spy := Mock(wraps=top_stars._up_to))

    def apply_changes(unstarred_ids=(), feed_changes=()) -> tuple[dict, int]:
        feed_rows = [
            (next(change_ids), op, *feed(*row), utc("2025-01-01"))
            for op, *row in feed_changes
        ]
        entry_rows = [
            (next(change_ids), "update", *make_star(entry_id, False))
            for entry_id in unstarred_ids
        ]
        append_rows(input_dir, FEED_LOG.name, feed_rows)
        append_rows(input_dir, ENTRY_LOG.name, entry_rows)
        lookup_spy.reset_mock()
        stars_by_user = {}
        for row in job.catch_up_with(input_dir).orderBy("starred_order").collect():
            stars_by_user.setdefault(row.user_name, []).append(row.entry_id)
        return stars_by_user, lookup_spy.call_count

    assert apply_changes() == ({"ada": [59, 58]}, 0)
    assert apply_changes(unstarred_ids=[59, 58, 57, 55]) == ({"ada": [56, 54]}, 0)
    ownership_changes = [("delete", 105, 1), ("update", 104, 2), ("update", 103, 2)]
    assert apply_changes([56], ownership_changes) == (
        {"ada": [29, 28], "Bo": [49, 48], None: [54, 53]},
        2,
    )


parametrize_chained_jobs = pytest.mark.parametrize(
    ("job", "statement"),
    [
        (reports.LiveUserSummary, sql.FINAL_USER_SUMMARY),
        (
            top_stars.LiveUserTopStars,
            f"FROM ({sql.FINAL_USER_TOP_STARS}) WHERE starred_order = 1",
        ),
    ],
    ids=["user_summary", "user_top_stars"],
)


@parametrize_chained_jobs
def test_concurrent_stages_tolerate_uneven_progress(spark, tmp_path, job, statement):
    tables = make_messy_tables()
    logs = (FEED_LOG.name, ENTRY_LOG.name)
    input_dir = write_tables(tmp_path / "data", tables | dict.fromkeys(logs, ()))
    streaming_job = job(
        ReaderTables.from_folder(spark, input_dir),
        tmp_path / "state",
        Limits(user_stars=1),
    )
    queries = streaming_job.start(
        *streaming_job.changes(input_dir), interval="100 milliseconds"
    )
    try:
        for batch_index in range(4):
            for log in logs:
                append_rows(input_dir, log, tables[log][batch_index::4])
            queries[0].processAllAvailable()
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_matches_sql(streaming_job.catch_up_with(input_dir), input_dir, statement)


@parametrize_chained_jobs
def test_handles_out_of_order_batches_in_one_run(spark, tmp_path, job, statement):
    tables = make_messy_tables()
    logs = (FEED_LOG.name, ENTRY_LOG.name)
    input_dir = write_tables(tmp_path / "data", tables | dict.fromkeys(logs, ()))
    for log in logs:
        shuffled_rows = Random(3).sample(tables[log], len(tables[log]))
        for batch_index in range(3):
            append_rows(input_dir, log, shuffled_rows[batch_index::3])
    streaming_job = job(
        ReaderTables.from_folder(spark, input_dir),
        tmp_path / "state",
        Limits(user_stars=1),
    )
    assert_matches_sql(
        streaming_job.catch_up_with(input_dir, files_per_batch=1), input_dir, statement
    )


def test_recent_feeds_are_updated_after_each_batch(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", make_small_reader_tables())
    job = reports.LiveFeedCatalog(
        ReaderTables.from_folder(spark, input_dir),
        tmp_path / "state",
        Limits(new_feeds=3),
    )

    def apply_changes(*changes) -> list[int]:
        rows = [
            (change_id, op, *feed(feed_id, 1), utc("2025-01-01"))
            for change_id, op, feed_id in changes
        ]
        append_rows(input_dir, FEED_LOG.name, rows)
        job.catch_up_with(input_dir)
        return collect_column(job.recent_feeds.read().orderBy("position"), "feed_id")

    assert apply_changes((1, "insert", 200)) == [200, 106, 105]
    assert apply_changes((5, "delete", 200), (6, "delete", 105)) == [106, 104, 104]
    assert apply_changes((2, "update", 200), (7, "update", 104)) == [106, 104, 104]
    assert_matches_sql(job.result(), input_dir, sql.FINAL_FEED_CATALOG)


def test_local_session_defaults_to_one_state_partition_per_core(
    spark, messy_dir, tmp_path, configure
):
    configure(PARTITIONS_SETTING, 3)
    spark.conf.unset(PARTITIONS_SETTING)
    star_events.run_stream_star_events(spark, messy_dir, tmp_path)
    partitions = list((tmp_path / "checkpoints" / "0" / "state" / "0").glob("[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert spark.conf.get(PARTITIONS_SETTING, None) is None


def test_recent_stars_promotes_older_entry_after_unstar(spark, tmp_path):
    changes = [
        (1, "update", *make_entry(1, 100, False, changed="2025-01-01")),
        (2, "insert", *make_entry(50, 100, True, changed="2020-01-01")),
    ]
    input_dir = write_tables(
        tmp_path / "data", make_small_reader_tables() | {ENTRY_LOG.name: changes}
    )
    job = reports.LiveRecentStars(
        ReaderTables.from_folder(spark, input_dir),
        tmp_path / "state",
        Limits(new_stars=2),
    )
    assert collect_column(
        job.catch_up_with(input_dir).orderBy("position"), "entry_id"
    ) == [9, 8]


def test_late_event_merges_sessions_in_running_stream(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", make_small_reader_tables())
    job = activity.ReadingSessions(
        read_table(spark, input_dir, "feeds"), tmp_path / "state"
    )
    queries = job.start(
        read_stream(spark, input_dir, ENTRY_LOG.name), interval="100 milliseconds"
    )

    def process_events(**event_times: str) -> list[int]:
        rows = [
            (
                ord(label),
                "update",
                *make_entry(1, 100, True, changed=f"2025-01-01 {time}"),
            )
            for label, time in event_times.items()
        ]
        append_rows(input_dir, ENTRY_LOG.name, rows)
        for query in queries:
            query.processAllAvailable()
        return collect_column(job.result().orderBy("session_start"), "changes")

    try:
        assert process_events(a="06:00", b="10:00", d="11:00") == [1, 1, 1]
        assert process_events(c="10:30", b="10:00") == [1, 3]
    finally:
        for query in queries:
            query.stop()
