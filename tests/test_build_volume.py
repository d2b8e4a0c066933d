"""Tests for the volume of intermediate and shuffle data produced while building documents."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feedlens.defaults import SITE
from feedlens.plans import reader
from feedlens.storage import documents, files, ranges
from tests.samples import expected_multipart_etag, read_tree


def test_sorted_text_is_staged_compressed_and_round_trips(
    spark, tmp_path, monkeypatch, configure
):
    configure(ranges.PIECE_BYTES_SETTING, 300_001)
    monkeypatch.setitem(
        documents.COMPRESSED_TEXT_OPTIONS, "parquet.block.size", "50000"
    )
    monkeypatch.setattr(
        documents, "scratch_folder", lambda *_: str(tmp_path / "scratch")
    )
    markup = "<li>é</li>" * 50
    lines_df = spark.range(4000).selectExpr(
        "'1' rel_path", "id place", f"id || '{markup}' line"
    )
    (document,) = documents.write_documents(lines_df, str(tmp_path / "site")).collect()
    expected = "".join(f"{number}{markup}\n" for number in range(4000)).encode()
    assert b"".join(map(files.read_bytes, document.pieces)) == expected
    assert document.md5 == expected_multipart_etag(expected, 300_001)
    assert sum(map(len, read_tree(tmp_path / "scratch").values())) < len(expected) / 4


def test_icons_are_joined_per_range_and_excluded_from_row_shuffle(spark, capsys):
    rows_df = spark.range(300).select(
        col("id").alias("place"), (col("id") % 3).alias("icon_id")
    )
    icons_df = spark.range(2).selectExpr(
        "id", "'image/png' mime_type", "binary(string(id)) content"
    )
    joined_df = reader.with_icons_by_range(
        rows_df, icons_df, "none", ["place"], stored_ranges=4
    )
    joined_df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput ([^\n]*)", capsys.readouterr().out
    )
    (row_shuffle_columns,) = (
        columns for columns in exchange_inputs if "place" in columns
    )
    assert (
        "feed_icon" not in row_shuffle_columns and "content" not in row_shuffle_columns
    )
    expected_icons = [
        "data:image/png;base64,MA==",
        "data:image/png;base64,MQ==",
        "none",
    ]
    sorted_rows = (
        joined_df.sortWithinPartitions("place").select("place", "feed_icon").collect()
    )
    assert sorted_rows == list(enumerate(expected_icons * 100))
