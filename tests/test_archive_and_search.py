"""Tests for the monthly entry archive and the static search index of starred articles."""

import json

import pytest

from feedlens.defaults import ARCHIVE_CUTOFFS
from feedlens.plans.archive import EntryArchive, run_entries_archive
from feedlens.plans.sql import ARCHIVED_ENTRIES
from feedlens.sources.tables import read_table
from feedlens.website import search_index
from feedlens.website.search_index import look_up_word, run_star_search_index
from feedlens.website.sql import TITLE_WORDS
from tests.comparing import assert_matches_sql, collect_column
from tests.samples import make_entry, read_tree, write_tables


def test_archive_keeps_each_entry_in_one_table_and_is_idempotent(
    spark, data_dir, tmp_path
):
    assert_matches_sql(
        run_entries_archive(spark, data_dir, tmp_path), data_dir, ARCHIVED_ENTRIES
    )
    files_before = read_tree(tmp_path)
    run_entries_archive(spark, data_dir, tmp_path)
    assert read_tree(tmp_path) == files_before


def test_archive_recovers_from_interrupted_run(spark, tmp_path, monkeypatch):
    timestamps = ["2024-06-30 23:59:59", "2024-07-01", "2024-07-15", "2024-10-15", None]
    rows = [
        make_entry(entry_id, 1, None, changed=timestamp)
        for entry_id, timestamp in enumerate(timestamps)
    ]
    data_dir = write_tables(
        tmp_path / "data", {"entries": [*rows, make_entry(9, 1, True)]}
    )
    archive = EntryArchive(spark, tmp_path / "stored")
    archive.create(read_table(spark, data_dir, "entries"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(archive.state, "replace", raise_interrupted)
        archive.move_before(ARCHIVE_CUTOFFS[0])
    assert (archive.working().count(), archive.archived().count()) == (6, 0)

    archive.move_before(ARCHIVE_CUTOFFS[1])
    assert sorted(collect_column(archive.working(), "id")) == [3, 4, 9]
    raw_archive_df = spark.read.parquet(str(tmp_path / "stored" / "archive"))
    archived_rows = [
        (row.id, str(row.archive_month), row.archived_run)
        for row in raw_archive_df.collect()
    ]
    assert sorted(archived_rows) == [
        (0, "2024-06-01", 1),
        (1, "2024-07-01", 1),
        (2, "2024-07-01", 2),
    ]


def test_index_contains_all_title_words_of_starred_articles(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(search_index, "PAGE_HITS", 7)
    assert_matches_sql(run_star_search_index(spark, data_dir), data_dir, TITLE_WORDS)


def make_starred_entry(entry_id: int, url: str, title: str | None) -> tuple:
    return entry_id, None, True, None, title, url, None, None


@pytest.fixture
def stars_dir(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(search_index, "PAGE_HITS", 10)
    monkeypatch.setattr(search_index, "FILE_BYTES", 500)
    rows = [
        make_starred_entry(entry_id, f"/{entry_id}", f"The word{entry_id}")
        for entry_id in range(10, 35)
    ]
    rows += [
        make_starred_entry(1, "/é", 'Café, <b>THE</b> "café"\ncafe'),
        make_starred_entry(2, "/é", "later title"),
    ]
    return write_tables(
        tmp_path / "data",
        {"entries": [*rows, make_starred_entry(3, "/untitled", None)]},
    )


def test_lookup_reads_few_files_and_ranks_by_star_count(
    spark, stars_dir, tmp_path, monkeypatch
):
    index_dir, paths_read = tmp_path / "index", []
    run_star_search_index(spark, stars_dir, index_dir)
    pages = [
        [hit["entry_id"] for hit in look_up_word(index_dir, "The", page)]
        for page in range(4)
    ]
    assert pages == [[1, *range(10, 19)], [*range(19, 29)], [*range(29, 35)], []]
    assert look_up_word(index_dir, "later") == []

    original_read_bytes = search_index.read_bytes
    monkeypatch.setattr(
        search_index,
        "read_bytes",
        lambda path: paths_read.append(path) or original_read_bytes(path),
    )
    article = {
        "entry_id": 1,
        "url": "/é",
        "title": 'Café, <b>THE</b> "café"\ncafe',
        "stars": 2,
    }
    assert look_up_word(index_dir, "CAFÉ") == [article | {"positions": [1, 5]}]
    assert len(paths_read) == 3 < len(read_tree(index_dir)) / 3


def test_index_is_deterministic_and_overwritten_on_rerun(
    spark, stars_dir, small_dir, tmp_path, configure
):
    for num_partitions in (1, 5):
        configure("spark.sql.shuffle.partitions", num_partitions)
        run_star_search_index(spark, stars_dir, tmp_path / str(num_partitions))
    assert read_tree(tmp_path / "1") == read_tree(tmp_path / "5")
    small_index_df = run_star_search_index(spark, small_dir, tmp_path / "1")
    assert_matches_sql(small_index_df, small_dir, TITLE_WORDS)
    assert [] in map(json.loads, read_tree(tmp_path / "1").values())
