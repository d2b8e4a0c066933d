"""Tests that star events stay correct and efficient when changes are skewed toward one entry."""

from random import Random
from unittest.mock import Mock

import pytest

from feedlens.operators.changes import ENTRY_LOG
from feedlens.sources.tables import read_stream, read_table
from feedlens.streaming.sql import STAR_EVENTS
from feedlens.streaming.star_events import MAX_RECENT_CHANGES, StarEvents
from tests.comparing import assert_matches_sql
from tests.samples import (
    append_rows,
    make_entry,
    make_small_reader_tables,
    write_tables,
)


def make_change(
    change_id: int, starred: bool | None, entry_id: int = 1, op: str = "update"
) -> tuple:
    return change_id, op, *make_entry(entry_id, 100, starred, changed="2025-01-01")


@pytest.fixture
def folder(tmp_path) -> str:
    entries = [make_entry(1, 100, True), make_entry(2, 100, False)]
    return write_tables(
        tmp_path / "data", make_small_reader_tables() | {"entries": entries}
    )


@pytest.fixture
def job(spark, folder, tmp_path) -> StarEvents:
    job = StarEvents(read_table(spark, folder, "entries"), tmp_path / "state")
    job._searched = Mock(wraps=job._searched)
    return job


def test_handles_out_of_order_and_duplicate_changes_for_hot_keys(
    spark, folder, job, hot_groups
):
    rng = Random(0)
    ops = ["insert", "update", "update", "delete"]
    changes = [
        make_change(
            change_id,
            rng.choice([True, True, False, None]),
            rng.choice([1, 1, 2, 3]),
            op,
        )
        for change_id, op in enumerate(rng.choices(ops, k=40 * MAX_RECENT_CHANGES), -20)
    ]
    changes += rng.sample(changes, 200)
    rng.shuffle(changes)
    for batch_index in range(3):
        append_rows(folder, ENTRY_LOG.name, changes[batch_index::3])
    result_df = job.catch_up(read_stream(spark, folder, ENTRY_LOG.name, 1))
    assert_matches_sql(result_df, folder, STAR_EVENTS)
    assert job._searched.call_count == 2


def test_late_change_appends_two_log_rows_regardless_of_history_size(
    spark, folder, job
):
    def process_changes(*changes: tuple) -> tuple[int, int]:
        append_rows(folder, ENTRY_LOG.name, list(changes))
        result_df = job.catch_up(read_stream(spark, folder, ENTRY_LOG.name))
        assert_matches_sql(result_df, folder, STAR_EVENTS)
        log_df = spark.read.parquet(f"{job.state_dir}/changes")
        row_count, max_recent_size = log_df.selectExpr(
            "count(change_id)", "max(size(memory.recent))"
        ).first()
        assert max_recent_size == MAX_RECENT_CHANGES
        return row_count, job._searched.call_count

    history = [
        make_change(change_id, change_id != 500) for change_id in range(0, 1000, 2)
    ]
    assert process_changes(*history) == (500, 0)
    assert process_changes(make_change(991, False), make_change(996, True)) == (502, 0)
    assert process_changes(make_change(7, False), make_change(4, True)) == (504, 1)
