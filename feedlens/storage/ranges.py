"""Split large files into byte ranges that tasks can hash and upload in parallel.

A file's checksum depends only on its bytes and the piece size, not on its storage layout. Files up
to the piece size use a plain MD5. Larger files use the ETag of a multipart upload with exactly
that part size. Checksums are therefore comparable across plain files, documents stored in pieces,
files in a folder store and objects in a bucket.
"""

from __future__ import annotations

import hashlib
import io
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce
from math import ceil
from typing import TypedDict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    unhex,
    when,
)

from feedlens.functions.arrays import collect_ordered
from feedlens.operators.tasks import (
    RowIterator,
    map_rows,
    repartition_one_per_task,
    repartition_by_workload,
)
from feedlens.storage.files import compute_md5, open_file, get_file_size
from feedlens.storage.scratch import materialize, materialize_with_count

PIECE_BYTES_SETTING = "spark.feedlens.pieceBytes"
DEFAULT_PIECE_BYTES = 128 * 1024 * 1024

# Object store limit on the number of parts in a multipart upload.
MAX_PIECES = 10_000

SPANS_FIELD = "spans array<struct<source: string, start: long, end: long>>"


class Span(TypedDict):
    """The byte range [`start`, `end`) of the file `source`."""

    source: str
    start: int
    end: int


def get_piece_bytes(spark: SparkSession) -> int:
    """Return the number of bytes of a large file that one task writes, hashes or uploads."""
    return int(spark.conf.get(PIECE_BYTES_SETTING, str(DEFAULT_PIECE_BYTES)))


def multipart_etag(part_md5s: Iterable[str]) -> str:
    """Compute the S3 multipart ETag from the hex MD5s of the parts."""
    digests = [bytes.fromhex(md5) for md5 in part_md5s]
    return f"{hashlib.md5(b''.join(digests), usedforsecurity=False).hexdigest()}-{len(digests)}"


def is_multipart(checksum_col: str) -> Column:
    """Return a condition that is true for multipart checksums and ETags."""
    return col(checksum_col).contains("-")


def split_into_ranges(
    file_sizes: Sequence[tuple[str, int]], piece_bytes: int
) -> list[list[Span]]:
    """Split the concatenation of the files into byte ranges, equal in size except for the last."""
    step = max(piece_bytes, ceil(sum(size for _, size in file_sizes) / MAX_PIECES))
    spans, offset = defaultdict(list), 0
    for source, size in file_sizes:
        for index in range(offset // step, ceil((offset + size) / step)):
            start = max(index * step - offset, 0)
            end = min((index + 1) * step - offset, size)
            spans[index].append(Span(source=source, start=start, end=end))
        offset += size
    return list(spans.values())


def open_spans(spans: Sequence[Span]) -> pa.NativeFile:
    """Open the concatenated spans as one seekable file. Only the requested bytes are loaded."""
    return pa.PythonFile(_ConcatenatedSpanReader(spans), "r")


def open_pieces(pieces: Sequence[str]) -> pa.NativeFile:
    """Open the concatenated pieces as one seekable file."""
    if len(pieces) == 1:
        return open_file(*pieces)
    return open_spans(
        [Span(source=piece, start=0, end=get_file_size(piece)) for piece in pieces]
    )


def explode_byte_ranges(files: DataFrame) -> DataFrame:
    """Explode `pieces` into one row and one task per byte range, adding `number` and `spans`."""
    piece_bytes = get_piece_bytes(files.sparkSession)

    def split_files(rows: RowIterator) -> RowIterator:
        for row in rows:
            sizes = [(piece, get_file_size(piece)) for piece in row["pieces"]]
            for part_number, spans in enumerate(
                split_into_ranges(sizes, piece_bytes) or [[]], 1
            ):
                yield row | {"number": part_number, "spans": spans}

    schema = (
        f"{files.drop('pieces').schema.toNullable().toDDL()}, number int, {SPANS_FIELD}"
    )
    return repartition_one_per_task(
        *materialize_with_count(map_rows(files, split_files, schema))
    )


def with_checksums(
    files: DataFrame, key: str = "rel_path", multipart: bool = True
) -> DataFrame:
    """Fill in missing `md5` values by streaming each file's `pieces`.

    If `multipart` is False, large files also get a plain MD5, each computed by a single task.
    """
    schema = files.schema.toNullable().toDDL()

    def hash_files(rows: RowIterator) -> RowIterator:
        for row in rows:
            with open_pieces(row["pieces"]) as reader:
                yield row | {"size_bytes": reader.size(), "md5": compute_md5(reader)}

    is_large = lit(multipart) & (
        col("size_bytes") > get_piece_bytes(files.sparkSession)
    )
    unhashed_df = files.where("md5 is null")
    hashed_dfs = [files.where("md5 is not null")]
    single_part_bytes = F.sum(when(~is_large, col("size_bytes")))
    stats_df = unhashed_df.agg(
        count_if(is_large), count_if(~is_large), single_part_bytes
    )
    multipart_count, single_part_count, single_part_bytes = stats_df.first()
    if single_part_count:
        partitioned_df = repartition_by_workload(
            unhashed_df.where(~is_large), single_part_count, single_part_bytes
        )
        hashed_dfs.append(materialize(map_rows(partitioned_df, hash_files, schema)))
    if multipart_count:
        hashed_dfs.append(
            materialize(_with_multipart_checksums(unhashed_df.where(is_large), key))
        )
    return reduce(DataFrame.unionByName, hashed_dfs)


def _with_multipart_checksums(files: DataFrame, key: str) -> DataFrame:
    def hash_ranges(rows: RowIterator) -> RowIterator:
        for row in rows:
            with open_spans(row["spans"]) as reader:
                yield row | {"md5": compute_md5(reader)}

    ranges_df = explode_byte_ranges(files.select(key, "pieces"))
    hashed_df = map_rows(
        ranges_df, hash_ranges, f"{key} string, number int, md5 string"
    )
    combined_md5 = F.md5(unhex(array_join(collect_ordered("number", "md5"), "")))
    etags_df = hashed_df.groupBy(key).agg(
        concat_ws("-", combined_md5, count("*")).alias("md5")
    )
    return files.drop("md5").join(etags_df, key)


class _ConcatenatedSpanReader(io.RawIOBase):
    def __init__(self, spans: Sequence[Span]) -> None:
        self._spans, self._position = spans, 0
        self._size = sum(span["end"] - span["start"] for span in spans)
        self._reader_of = lru_cache(maxsize=1)(open_file)

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def read(self, size: int = -1) -> bytes:
        chunks = []
        span_offset = self._position
        remaining = self._size if size < 0 else size
        for span in self._spans:
            length = span["end"] - span["start"]
            if (read_size := min(length - span_offset, remaining)) > 0:
                reader = self._reader_of(span["source"])
                chunks.append(reader.read_at(read_size, span["start"] + span_offset))
                remaining, self._position = (
                    remaining - read_size,
                    self._position + read_size,
                )
            span_offset = max(span_offset - length, 0)
        return b"".join(chunks)

    def close(self) -> None:
        self._reader_of.cache_clear()
        super().close()
