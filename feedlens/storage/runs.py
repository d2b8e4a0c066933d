"""Read a large text file in parallel, grouping consecutive lines with the same key into a row."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.tasks import RowIterator, map_rows, choose_task_count
from feedlens.storage.files import CHUNK_BYTES, get_file_size
from feedlens.storage.ranges import Span, open_spans, get_piece_bytes


def read_line_groups(
    spark: SparkSession, pieces: Sequence[str], key_pattern: re.Pattern[bytes]
) -> DataFrame:
    """Return one `text` row per group of consecutive lines with the same key, without a shuffle.

    The key is the first capture group of `key_pattern`, matched at the start of each line. Lines
    that don't match are dropped. Each task reads one byte range of the concatenated pieces, and
    continues past the end of the range to complete its last group.
    """
    spans = [Span(source=piece, start=0, end=get_file_size(piece)) for piece in pieces]
    total_bytes = sum(span["end"] for span in spans)
    min_tasks = total_bytes / get_piece_bytes(spark)
    num_tasks = choose_task_count(
        spark, min_tasks, worthwhile=max(min_tasks, total_bytes / CHUNK_BYTES)
    )

    def read_partition(rows: RowIterator) -> RowIterator:
        for task_index in (row["id"] for row in rows):
            with io.BufferedReader(open_spans(spans), CHUNK_BYTES) as reader:
                start = (
                    _find_next_line_start(reader, total_bytes * task_index // num_tasks)
                    if task_index
                    else 0
                )
                end = _find_next_line_start(
                    reader, total_bytes * (task_index + 1) // num_tasks
                )
                for lines in _runs(reader, start, end, key_pattern):
                    yield {"text": b"".join(lines).removesuffix(b"\n")}

    return map_rows(
        spark.range(num_tasks, numPartitions=num_tasks), read_partition, "text string"
    )


def _find_next_line_start(reader: io.BufferedReader, position: int) -> int:
    reader.seek(position)
    return position + len(reader.readline())


def _runs(
    reader: io.BufferedReader, start: int, end: int, key_pattern: re.Pattern[bytes]
) -> Iterator[list[bytes]]:
    """Yield the line groups that begin in (`start`, `end`], or in [0, `end`] if `start` is 0."""
    reader.seek(start)
    offset, current_key, lines = start, None, []
    for line in reader:
        match = key_pattern.match(line)
        if (line_key := match and match[1]) != current_key:
            if lines:
                yield lines
            starts_in_range = (start < offset or not start) and offset <= end
            current_key = line_key
            lines = [line] if match and starts_in_range else []
        elif lines:
            lines.append(line)
        offset += len(line)
        if offset > end and not lines:
            return
    if lines:
        yield lines
