"""Tests for change data capture from extracts and for purging deleted accounts' data."""

import re
from operator import itemgetter

import pytest

from feedlens.operators.changes import ENTRY_LOG, FEED_LOG
from feedlens.plans import purge, sql
from feedlens.sources.capture import capture_changes
from feedlens.sources.schemas import SCHEMAS
from feedlens.sources.sql import CAPTURED_CHANGES
from feedlens.sources.tables import SourceError, read_table
from feedlens.storage import in_place
from tests.comparing import assert_matches_sql, query_duckdb
from tests.samples import (
    feed,
    read_tree,
    make_small_reader_tables,
    write_tables,
    write_tree,
)

LOGS = (FEED_LOG, ENTRY_LOG)


@pytest.fixture
def later_dir(messy_dir, tmp_path) -> str:
    def apply_changes(table_name: str) -> list[tuple]:
        rows = query_duckdb(
            messy_dir, sql.with_changes_applied(f"FROM {table_name}", table_name)
        )
        return list(map(itemgetter(*SCHEMAS[table_name].names), rows))

    return write_tables(
        tmp_path / "later", {log.table: apply_changes(log.table) for log in LOGS}
    )


def test_replaying_captured_changes_reproduces_extracts_in_both_directions(
    spark, messy_dir, later_dir, tmp_path, hot_groups
):
    log_dir = str(tmp_path / "logs")

    def assert_replay_matches(expected_dir: str) -> list[list[dict]]:
        for log in LOGS:
            base_df = read_table(spark, messy_dir, log.table)
            changes_df = read_table(spark, log_dir, log.name)
            assert_matches_sql(
                log.applied(base_df, changes_df), expected_dir, f"FROM {log.table}"
            )
        return [
            query_duckdb(log_dir, f"FROM {log.name} ORDER BY change_id") for log in LOGS
        ]

    changes_df = capture_changes(spark, messy_dir, later_dir, log_dir)
    assert_matches_sql(changes_df, messy_dir, CAPTURED_CHANGES)
    initial_logs = assert_replay_matches(later_dir)
    capture_changes(spark, messy_dir, later_dir, log_dir)
    assert assert_replay_matches(later_dir) == initial_logs

    capture_changes(spark, later_dir, messy_dir, log_dir)
    for log, initial_rows, all_rows in zip(
        LOGS, initial_logs, assert_replay_matches(messy_dir)
    ):
        assert list(all_rows[0]) == SCHEMAS[log.name].names
        assert all_rows[: len(initial_rows)] == initial_rows
        assert (
            len({row["change_id"] for row in all_rows})
            == len(all_rows)
            == 2 * len(initial_rows)
        )


def test_recurring_change_between_same_directories_is_captured_again(spark, tmp_path):
    extracts = {}
    for title in ("old", "new"):
        write_tables(tmp_path / title, {"feeds": [feed(1, 1, title=title)]})
        extracts[title] = read_tree(tmp_path / title)
    for titles in (("old", "new"), ("new", "old"), ("old", "new"), ("old", "new")):
        extract_dirs = (
            write_tree(tmp_path / name, extracts[t]) for name, t in zip("ab", titles)
        )
        capture_changes(spark, *extract_dirs, str(tmp_path / "logs"))
    change_rows = query_duckdb(
        tmp_path / "logs", "FROM feed_changes ORDER BY change_id"
    )
    assert [row["title"] for row in change_rows] == ["new", "old", "new"]


def test_capture_requires_both_extracts(spark, messy_dir, tmp_path):
    with pytest.raises(SourceError, match="table feeds is missing"):
        capture_changes(spark, messy_dir, str(tmp_path), str(tmp_path / "logs"))
    assert not (tmp_path / "logs").exists()


def test_purge_deletes_exactly_the_reported_rows(spark, data_dir, tmp_path):
    purged_df = purge.run_account_purge(spark, data_dir, tmp_path)
    assert_matches_sql(purged_df, data_dir, sql.PURGED_ROWS)
    for table_name, (id_column, _) in purge.PURGE_KEYS.items():
        purged_ids_sql = (
            f"SELECT row_id FROM ({sql.PURGED_ROWS}) WHERE table_name = '{table_name}'"
        )
        remaining_rows_sql = (
            f"FROM {table_name} WHERE {id_column} NOT IN ({purged_ids_sql})"
        )
        assert_matches_sql(
            read_table(spark, tmp_path, table_name), data_dir, remaining_rows_sql
        )
    assert purge.run_account_purge(spark, tmp_path).isEmpty()


def test_purge_rerun_removes_all_deleted_account_rows_after_interruption(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 1)
    tables = make_small_reader_tables()
    output_dir = tmp_path / "copy"
    purged_df = purge.run_account_purge(
        spark, write_tables(tmp_path / "first", tables), output_dir
    )
    assert sorted(purged_df.collect()) == [("entries", 8, 1), ("feeds", 106, 1)]
    later_dir = write_tables(
        tmp_path / "later", tables | {"users": tables["users"][1:]}
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(in_place, "for_each_partition", raise_interrupted)
        purge.run_account_purge(spark, later_dir, output_dir)
    with pytest.raises(Exception, match="part-00000.parquet"):
        read_table(spark, output_dir, "feeds").collect()
    purge.run_account_purge(spark, later_dir, output_dir)
    for table_name, expected_ids in {
        "feeds": [103, 104, 105],
        "entries": [6, 7, 9],
        "users": [2, 3, 4],
    }.items():
        assert [
            row["id"]
            for row in query_duckdb(output_dir, f"FROM {table_name} ORDER BY id")
        ] == expected_ids
    assert all(
        re.fullmatch(r"\w+\.parquet/part-\d+\.parquet", path)
        for path in read_tree(output_dir)
    )


def test_purge_does_not_overwrite_unrelated_or_source_data(spark, small_dir, tmp_path):
    other_dir = write_tables(tmp_path, make_small_reader_tables())
    files_before = read_tree(tmp_path)
    with pytest.raises(FileExistsError, match="didn't write"):
        purge.run_account_purge(spark, small_dir, other_dir)
    with pytest.raises(SourceError, match="folder of its own"):
        purge.run_account_purge(spark, other_dir, other_dir)
    assert read_tree(tmp_path) == files_before
