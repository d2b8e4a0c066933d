"""Assemble rows into text files of any size, such as a single JSON document for a whole site.

The input is a *lines* DataFrame: `rel_path` identifies the file, `place` is the sort key within
it, and `line` is text without line breaks. The output is a *files* DataFrame, the input format for
publishing:

    rel_path, size_bytes, md5   file metadata; for a large file, md5 is a multipart checksum
    content                     the bytes of an inline file, otherwise null
    pieces                      the ordered locations of a file's bytes on storage, otherwise null

A document too large for one task is stored as numbered pieces, with a manifest, in the directory
`<name>.pieces`. Publishing concatenates them into the single object `<name>`.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    octet_length,
)

from feedlens.functions.arrays import collect_ordered
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.tasks import (
    RowIterator,
    create_local_df,
    map_rows,
    repartition_one_per_task,
)
from feedlens.storage.files import (
    join_path,
    list_children,
    inside,
    is_file,
    is_folder,
    open_file,
    read_bytes,
    read_chunks,
    get_file_size,
    write_file,
)
from feedlens.storage.ranges import (
    SPANS_FIELD,
    split_into_ranges,
    multipart_etag,
    open_pieces,
    get_piece_bytes,
)
from feedlens.storage.scratch import (
    materialize,
    materialize_with_count,
    scratch_folder,
    scratch_scope,
)

FILE_SCHEMA = (
    "rel_path string, size_bytes long, md5 string, content binary, pieces array<string>"
)
PIECES_SUFFIX = ".pieces"
PIECE_MANIFEST_FILE = "list.json"
# Overwrites the previous single-file version of a document. Readable as JSON and as a web page.
PIECES_PLACEHOLDER = (
    b'"This document is now kept in the .pieces folder beside this file."\n'
)

# Files up to this size are assembled inline, in a single row.
INLINE_BYTES_SETTING = "spark.feedlens.maxInlineBytes"
DEFAULT_INLINE_BYTES = 8 * 1024 * 1024

# Parquet options for text with repetitive markup and icons but very few duplicate values.
COMPRESSED_TEXT_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
}

_LINES_PER_READ = 512
_PART_NAME = re.compile(r"part-(\d+)-.*[.-]c(\d+)\.zstd\.parquet")
_COPY_SCHEMA = f"rel_path string, target string, {SPANS_FIELD}"


def open_content(file: dict) -> pa.NativeFile:
    """Open a reader for one row of a files DataFrame, whether inline or stored in pieces."""
    on_disk = file["content"] is None
    return open_pieces(file["pieces"]) if on_disk else pa.BufferReader(file["content"])


def get_multipart_file(folder: str, rel_path: str) -> dict | None:
    """Return the file record for the document `rel_path`, or None if it has no piece manifest."""
    pieces_dir = join_path(folder, rel_path + PIECES_SUFFIX)
    if not is_file(join_path(pieces_dir, PIECE_MANIFEST_FILE)):
        return None
    manifest = json.loads(read_bytes(join_path(pieces_dir, PIECE_MANIFEST_FILE)))
    pieces = [
        inside(posixpath.dirname(pieces_dir), name) for name in manifest["pieces"]
    ]
    return manifest | {"rel_path": rel_path, "pieces": pieces}


def to_inline_files(contents: DataFrame) -> DataFrame:
    """Convert rows of rel_path and content to a files DataFrame, preserving other columns."""
    return contents.withColumns(
        {
            "size_bytes": octet_length("content").cast("long"),
            "md5": md5("content"),
            "content": col("content").cast("binary"),
            "pieces": lit(None).cast("array<string>"),
        }
    )


def get_max_inline_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a file that is assembled inline."""
    return int(spark.conf.get(INLINE_BYTES_SETTING, str(DEFAULT_INLINE_BYTES)))


def assemble_files(lines: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Assemble many, mostly small, files from their lines.

    Small files are returned inline and not written out. Files above the inline limit are written
    to a scratch directory by `write_documents`. If all files are known to be small and `lines` is
    already partitioned by a column, pass it as `partition_col` to assemble them without a shuffle.
    """
    if partition_col:
        return _assemble_inline_files(lines, partition_col)
    spark = lines.sparkSession
    max_inline_bytes = get_max_inline_bytes(spark)
    lines = materialize(lines.withColumn("line_bytes", octet_length("line") + 1))
    sizes = lines.groupBy("rel_path").agg(F.sum("line_bytes").alias("size_bytes"))
    large_files, large_count = materialize_with_count(
        sizes.where(col("size_bytes") > max_inline_bytes)
    )
    inline_lines = (
        join_group_aggregates(lines, large_files, ["rel_path"], "left_anti")
        if large_count
        else lines
    )
    files = _assemble_inline_files(inline_lines)
    if not large_count:
        return files
    large_file_lines = join_group_aggregates(
        lines, large_files, ["rel_path"], "left_semi"
    )
    return files.unionByName(
        write_documents(large_file_lines, scratch_folder(spark, "large"))
    )


def save_contents(files: DataFrame, folder: str) -> DataFrame:
    """Write each row to `folder` as a single file, atomically replacing any existing one.

    Returns rel_path, size_bytes and pieces. Files in pieces are streamed, never held in memory.
    """

    def write_partition(rows: RowIterator) -> RowIterator:
        for row in rows:
            location = inside(folder, row["rel_path"])
            chunks = chain.from_iterable(map(read_chunks, row["pieces"] or ()))
            write_file(location, chunks if row["content"] is None else [row["content"]])
            yield row | {"content": None, "pieces": [location]}

    contents = files.select("rel_path", "size_bytes", "content", "pieces")
    schema = "rel_path string, size_bytes long, pieces array<string>"
    return materialize(map_rows(contents, write_partition, schema))


def read_texts(files: DataFrame, key: str = "rel_path") -> DataFrame:
    """Return each row's string column `key` and the concatenated `text` of its pieces."""

    def read_partition(rows: RowIterator) -> RowIterator:
        for row in rows:
            yield {key: row[key], "text": b"".join(map(read_bytes, row["pieces"]))}

    return map_rows(
        files.select(key, "pieces"), read_partition, f"{key} string, text string"
    )


def write_documents(lines: DataFrame, folder: str) -> DataFrame:
    """Write a few files of any size to `folder` and return them as a files DataFrame."""
    partitioned_df = lines.repartitionByRange("rel_path", "place")
    return write_range_partitioned_documents(
        partitioned_df.withColumn("chapter", lit(0)), folder, "line"
    )


def write_range_partitioned_documents(
    partitioned_df: DataFrame, folder: str, line_col: Column | str
) -> DataFrame:
    """Write documents from lines range-partitioned by `place` within each numbered `chapter`.

    Spark sorts the lines and stages them as compressed Parquet. Tasks then decompress them into
    pieces split by byte count, so the same lines produce the same pieces and checksums regardless
    of partition boundaries. A single-piece file is stored directly under its name. Either layout
    replaces a previous version in the other layout.
    """
    spark = partitioned_df.sparkSession
    terminated_line = concat_ws("", line_col, lit("\n")).cast("binary")
    with scratch_scope():
        sorted_text = scratch_folder(spark, "sorted")
        (
            partitioned_df.withColumn("document", F.hex("rel_path"))
            .sortWithinPartitions("document", "chapter", "place")
            .select("document", "chapter", terminated_line.alias("line"))
            .withColumn("size", length("line"))
            .write.partitionBy("document", "chapter")
            .options(**COMPRESSED_TEXT_OPTIONS)
            .parquet(sorted_text)
        )
        copies = list(_plan_piece_copies(spark, sorted_text, folder))
        tasks = repartition_one_per_task(
            create_local_df(spark, copies, _COPY_SCHEMA), len(copies)
        )
        pieces = map_rows(
            tasks, _copy_pieces, "rel_path string, target string, size long, md5 string"
        )
        pieces_by_path = defaultdict(list)
        for piece in sorted(pieces.collect()):
            pieces_by_path[piece.rel_path].append(piece)
    files = [
        _finalize_document(folder, rel_path, file_pieces)
        for rel_path, file_pieces in pieces_by_path.items()
    ]
    return create_local_df(spark, files, FILE_SCHEMA)


def _assemble_inline_files(lines: DataFrame, *partition_cols: str) -> DataFrame:
    text = concat(array_join(collect_ordered("place", "line"), "\n"), lit("\n"))
    contents = lines.groupBy(*partition_cols, "rel_path").agg(text.alias("content"))
    return to_inline_files(contents.select("rel_path", "content"))


def _plan_piece_copies(
    spark: SparkSession, sorted_text: str, folder: str
) -> Iterator[dict]:
    """Yield the target location of each piece and its byte spans in the staged part files."""
    piece_bytes = get_piece_bytes(spark)
    for rel_path, sizes in _list_ordered_part_files(spark, sorted_text).items():
        ranges = split_into_ranges(sizes, piece_bytes)
        for piece_index, spans in enumerate(ranges):
            name = (
                rel_path
                if len(ranges) == 1
                else f"{rel_path}{PIECES_SUFFIX}/{piece_index:05d}"
            )
            yield dict(rel_path=rel_path, target=join_path(folder, name), spans=spans)


def _list_ordered_part_files(
    spark: SparkSession, sorted_text: str
) -> dict[str, list[tuple[str, int]]]:
    """Return each document's part files and text sizes, ordered by chapter, task and file number.

    The numbers are parsed because file names don't sort lexicographically beyond 99,999 tasks.
    """
    staged_df = spark.read.schema("size int, document string, chapter long").parquet(
        sorted_text
    )
    parts = (
        staged_df.groupBy("document", "chapter", "_metadata.file_name")
        .sum("size")
        .collect()
    )
    parts.sort(
        key=lambda part: (
            part.chapter,
            *map(int, _PART_NAME.match(part.file_name).groups()),
        )
    )
    sizes = defaultdict(list)
    for document, chapter, name, size in parts:
        source = join_path(
            sorted_text, f"document={document}", f"chapter={chapter}", name
        )
        sizes[bytes.fromhex(document).decode()].append((source, size))
    return sizes


def _copy_pieces(copies: RowIterator) -> RowIterator:
    """Write the lines that start in each piece's byte range, and checksum the exact range."""
    for copy in copies:
        digest = hashlib.md5(usedforsecurity=False)
        lines = (
            _read_lines_in_span(**span, exact=digest.update) for span in copy["spans"]
        )
        write_file(copy["target"], chain.from_iterable(lines))
        yield {**copy, "size": get_file_size(copy["target"]), "md5": digest.hexdigest()}


def _read_lines_in_span(
    source: str, start: int, end: int, exact: Callable[[pa.Buffer], None]
) -> Iterator[pa.Buffer]:
    """Yield the complete lines that start in a span of staged text.

    The `exact` callback receives the span's exact bytes, regardless of line boundaries.
    """
    for offset, line_offsets, text in _read_line_batches(source, start):
        if offset >= end:
            return
        span_start, span_end = np.clip([start - offset, end - offset], 0, text.size)
        exact(text[span_start:span_end])
        aligned_start, aligned_end = line_offsets[
            np.searchsorted(line_offsets, [span_start, span_end])
        ]
        yield text[aligned_start:aligned_end]


def _read_line_batches(
    source: str, start: int
) -> Iterator[tuple[int, np.ndarray, pa.Buffer]]:
    """Yield (offset, line offsets, bytes) per batch, from the row group containing byte `start`."""
    with open_file(source) as reader:
        parquet_file, offset = pq.ParquetFile(reader), 0
        for row_group in range(parquet_file.num_row_groups):
            sizes = parquet_file.read_row_group(row_group, ["size"], use_threads=False)[
                "size"
            ]
            if (group_end := offset + int(sizes.to_numpy().sum())) <= start:
                offset = group_end
                continue
            for batch in parquet_file.iter_batches(
                _LINES_PER_READ, [row_group], ["line"], use_threads=False
            ):
                lines = batch["line"]
                _, offsets_buffer, text = lines.buffers()
                line_offsets = np.frombuffer(
                    offsets_buffer, np.int32, len(lines) + 1, 4 * lines.offset
                )
                yield offset, line_offsets - line_offsets[0], text[
                    line_offsets[0] : line_offsets[-1]
                ]
                offset += int(line_offsets[-1] - line_offsets[0])


def _finalize_document(folder: str, rel_path: str, pieces: list) -> dict:
    """Return a document's file record, writing a manifest and clearing stale files if needed."""
    document_path = join_path(folder, rel_path)
    locations = [piece.target for piece in pieces if piece.size]
    md5s = [piece.md5 for piece in pieces]
    metadata = {
        "size_bytes": sum(piece.size for piece in pieces),
        "md5": md5s[0] if len(md5s) == 1 else multipart_etag(md5s),
    }
    pieces_dir = document_path + PIECES_SUFFIX
    if is_folder(pieces_dir):
        names = [
            piece.removeprefix(posixpath.dirname(document_path) + "/")
            for piece in locations
        ]
        manifest = json.dumps(metadata | {"pieces": names}, indent=1)
        write_file(join_path(pieces_dir, PIECE_MANIFEST_FILE), [manifest.encode()])
        piece_entries = (
            entry for entry in list_children(pieces_dir) if entry.name.isdecimal()
        )
        non_empty_paths = {
            join_path(pieces_dir, entry.name)
            for entry in piece_entries
            if entry.size_bytes
        }
        for stale_path in non_empty_paths.difference(locations):
            write_file(stale_path, [])
        if document_path not in locations and is_file(document_path):
            write_file(document_path, [PIECES_PLACEHOLDER])
    return metadata | {"rel_path": rel_path, "pieces": locations}
