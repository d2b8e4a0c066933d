"""Tests for the refresh loop that keeps the published site up to date."""

import pytest

from feedlens.defaults import SITE, SYNC
from feedlens.sources.tables import read_table
from feedlens.streaming import refresh
from tests.comparing import collect_column, collect_rows
from tests.expected_site import assert_rows_match_document, build_expected_document
from tests.samples import append_rows, make_messy_tables, utc, write_tables

LOGS = ("feed_changes", "entry_changes")


def read_run_outcomes(spark, log_dir) -> list[bool]:
    return collect_column(
        read_table(spark, log_dir, "refresh_runs").orderBy("finished_at"), "ok"
    )


def unreachable_store(*_):
    raise ConnectionError("the store is down")


def test_changes_read_by_failed_refresh_are_published_on_next_run(
    spark, tmp_path, monkeypatch
):
    tables = make_messy_tables()
    loop_dir = tmp_path / "loop"
    data_dir = write_tables(
        tmp_path / "data", tables | {log: tables[log][::2] for log in LOGS}
    )
    refresh.run_refresh_loop(spark, data_dir, output_dir=loop_dir)
    for log in LOGS:
        append_rows(data_dir, log, tables[log][1::2])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "publish_site", unreachable_store)
        refresh.run_refresh_loop(spark, data_dir, output_dir=loop_dir)
    published_df = refresh.run_refresh_loop(spark, data_dir, output_dir=loop_dir)
    assert_rows_match_document(
        collect_rows(published_df),
        build_expected_document(data_dir, "feeds", "entries"),
    )
    assert read_run_outcomes(spark, loop_dir) == [True, False, True]


def test_heartbeats_keep_two_rows_per_job_regardless_of_run_count(spark, tmp_path):
    run_log = refresh.RunLog(str(tmp_path))
    for ok in [True, False] * 5:
        run_log.record(utc("2025-01-01"), ok)
    assert len(read_run_outcomes(spark, run_log.folder)) == 10
    assert read_run_outcomes(spark, run_log.heartbeats) == [True, False]
