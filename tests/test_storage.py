"""Tests for shared scratch storage, atomic table commits and large text files."""

from collections import Counter
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, repeat

from feedlens.operators.tasks import create_local_df
from feedlens.settings import SettingsError
from feedlens.storage import documents, files, ranges, scratch
from feedlens.storage.batch_log import BatchLog, latest
from feedlens.storage.table_set import TableSet
from tests.comparing import collect_column
from tests.samples import expected_multipart_etag


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    outer_files = scratch.materialize(spark.range(3)).inputFiles()
    with scratch.scratch_scope():
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(shared_dir in path for path in outer_files + scoped_files)
    assert all(map(files.is_file, outer_files))
    assert not any(map(files.is_file, scoped_files))


def test_shared_folder_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.feedlens.unset")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SettingsError, match="all executors share"):
        scratch.get_shared_folder(spark)


def test_failed_write_preserves_existing_file(tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("no space left")

    file_path = str(tmp_path / "page")
    files.write_file(file_path, [b"old"])
    with pytest.raises(OSError, match="no space"):
        files.write_file(file_path, failing_chunks())
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"old"]


def test_temp_file_is_not_listed_during_write(tmp_path):
    def check_listing_during_write():
        assert len(list(tmp_path.iterdir())) == 1
        assert list(files.list_children(str(tmp_path))) == []
        yield b"text"

    files.write_file(str(tmp_path / "page"), check_listing_during_write())
    assert [child[:3] for child in files.list_children(str(tmp_path))] == [
        ("page", False, 4)
    ]


def test_tables_are_updated_atomically_on_commit(spark, tmp_path):
    writer = TableSet(spark, tmp_path)
    writer.replace("a", spark.range(1))
    writer.commit()
    writer.replace_all({"a": spark.range(2), "b": spark.range(3)})
    assert TableSet(spark, tmp_path).read("a").count() == 1
    assert "b" not in TableSet(spark, tmp_path)
    writer.commit(batch_id=4)
    reader = TableSet(spark, tmp_path)
    assert (reader.read("a").count(), reader.read("b").count(), reader.batch_id) == (
        2,
        3,
        4,
    )


def test_repeated_commits_remove_only_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    table_set = TableSet(spark, tmp_path)
    for _ in range(4):
        table_set.replace("t", spark.range(1))
        table_set.commit()
    assert len(list(tmp_path.glob("t-*"))) == 2
    assert (tmp_path / "notes.txt").exists()


def test_batch_log_returns_latest_rows_per_key(spark, tmp_path):
    rng, expected = Random(2), {}

    def make_batch(keys: list) -> DataFrame:
        values = {key: [rng.random() for _ in range(rng.randint(1, 2))] for key in keys}
        expected.update(values)
        rows = [{"key": key, "value": value} for key in values for value in values[key]]
        return create_local_df(spark, rows, "key long, value double")

    log = BatchLog(spark, tmp_path, lambda: make_batch([None, *range(30)]))
    for batch_id in range(5):
        log.append(make_batch(rng.sample([None, 0, 1, 2, -1], 3)), batch_id)
    expected_rows = Counter((key, value) for key in expected for value in expected[key])
    assert Counter(log.current("key").collect()) == expected_rows
    assert (
        Counter(latest(spark.read.parquet(str(tmp_path)), "key").collect())
        == expected_rows
    )


def test_batch_log_skips_empty_and_replayed_batches_and_initializes_once(
    spark, tmp_path
):
    for initial_size in (1, 9):
        log = BatchLog(spark, tmp_path, partial(spark.range, initial_size))
        log.append(spark.range(0), 0)
        log.append(spark.range(initial_size, initial_size + 1), 1)
    assert sorted(log.read().collect()) == [(0, -1), (1, 1)]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["batch=-1", "batch=1"]


def test_stale_versions_from_previous_runs_are_reported_but_not_removed(
    spark, tmp_path
):
    (tmp_path / "someone-else").mkdir()
    versions = []
    for _ in range(2):
        table_set = TableSet(spark, tmp_path)
        versions.append(
            Path(table_set.replace("t", spark.range(1)).inputFiles()[0]).parent.name
        )
        table_set.commit()
    assert [Path(path).name for path in table_set.leftovers()] == versions[:1]
    assert (tmp_path / versions[0]).exists()


def make_numbered_lines(spark, rel_path: str, num_lines: int, num_partitions: int = 2):
    line = concat(
        lit("é"), repeat(col("id").cast("string"), (col("id") % 9).cast("int"))
    )
    df = spark.range(num_lines).repartition(num_partitions)
    return df.select(lit(rel_path), "id", line).toDF("rel_path", "place", "line")


def expected_content(num_lines: int) -> bytes:
    return "".join(
        f"é{str(number) * (number % 9)}\n" for number in range(num_lines)
    ).encode()


def test_multipart_output_is_independent_of_shuffle_partitioning(
    spark, tmp_path, configure
):
    configure(ranges.PIECE_BYTES_SETTING, 1000)
    checksums = set()
    for num_partitions in (1, 6):
        configure("spark.sql.shuffle.partitions", num_partitions)
        lines_df = make_numbered_lines(spark, "deep/big.txt", 500, num_partitions)
        (written_file,) = documents.write_documents(lines_df, str(tmp_path)).collect()
        parts = list(map(files.read_bytes, written_file.pieces))
        assert b"".join(parts) == expected_content(500)
        assert all(part.endswith(b"\n") and len(part) < 1100 for part in parts)
        assert written_file.md5 == expected_multipart_etag(expected_content(500), 1000)
        checksums.add(written_file.md5)
    assert len(checksums) == 1
    file_metadata = documents.get_multipart_file(str(tmp_path), "deep/big.txt")
    assert file_metadata | {"content": None} == written_file.asDict()


def test_line_order_is_preserved_when_file_numbers_exceed_zero_padding(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.files.maxRecordsPerFile", 1)
    documents.write_documents(make_numbered_lines(spark, "many", 1002), str(tmp_path))
    assert Path(tmp_path, "many").read_bytes() == expected_content(1002)


def test_file_exceeding_inline_limit_is_written_separately(spark, tmp_path, configure):
    configure(documents.INLINE_BYTES_SETTING, 200)
    lines_df = make_numbered_lines(spark, "large", 300).union(
        make_numbered_lines(spark, "small", 5)
    )
    files_df = documents.assemble_files(lines_df)
    assert collect_column(files_df.where("content is not null"), "rel_path") == [
        "small"
    ]
    documents.save_contents(files_df, str(tmp_path))
    assert Path(tmp_path, "large").read_bytes() == expected_content(300)
    assert Path(tmp_path, "small").read_bytes() == expected_content(5)


def test_save_contents_rejects_path_traversal(spark, tmp_path):
    traversal_df = spark.sql("select '../up' as rel_path, 'text' as content")
    with pytest.raises(Exception, match="is not a path inside"):
        documents.save_contents(
            documents.to_inline_files(traversal_df), str(tmp_path / "site")
        )
    assert not (tmp_path / "up").exists()
