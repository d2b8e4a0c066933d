"""Overwrite a Parquet table in place, leaving none of its previous rows on storage."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.operators.tasks import (
    RowIterator,
    for_each_partition,
    create_local_df,
    repartition_by_workload,
)
from feedlens.storage.files import (
    join_path,
    list_children,
    is_file,
    is_folder,
    read_chunks,
    write_file,
)
from feedlens.storage.scratch import scratch_folder, scratch_scope

PART_NAME = re.compile(r"part-(\d+)\.parquet")
IN_PROGRESS_MARKER = (
    b"This table is being replaced. If the job was stopped, run it again.\n"
)


def replace_in_place(df: DataFrame, folder: str) -> None:
    """Overwrite the numbered part files in `folder` with `df`, and empty any leftover parts.

    The first part is unreadable until all others are written, so readers never see a mix of both
    versions. Raises FileExistsError if the directory contains any other data.
    """
    spark = df.sparkSession
    existing_part_count = _count_part_files(folder)
    empty_parquet = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(df.schema).empty_table(), empty_parquet)
    empty_parquet = empty_parquet.getvalue().to_pybytes()

    def copy_parts(parts: RowIterator) -> None:
        for part in parts:
            write_file(
                part["target"],
                read_chunks(part["source"]) if part["source"] else [empty_parquet],
            )

    with scratch_scope():
        temp_dir = scratch_folder(spark, "table")
        df.write.parquet(temp_dir)
        new_files = sorted(
            file for file in list_children(temp_dir) if file.name.endswith(".parquet")
        )
        sources = dict(enumerate(join_path(temp_dir, file.name) for file in new_files))
        first_part, *other_parts = (
            {
                "source": sources.get(index),
                "target": join_path(folder, f"part-{index:05}.parquet"),
            }
            for index in range(max(len(sources), existing_part_count, 1))
        )
        write_file(first_part["target"], [IN_PROGRESS_MARKER])
        size_bytes = sum(file.size_bytes for file in new_files)
        for parts in filter(None, (other_parts, [first_part])):
            copies_df = create_local_df(spark, parts, "source string, target string")
            for_each_partition(
                repartition_by_workload(copies_df, len(parts), size_bytes), copy_parts
            )


def _count_part_files(folder: str) -> int:
    names = [child.name for child in list_children(folder)] if is_folder(folder) else []
    matches = [
        PART_NAME.fullmatch(name) for name in names if not name.startswith(("_", "."))
    ]
    if is_file(folder) or not all(matches):
        raise FileExistsError(f"{folder} holds data that this job didn't write")
    return max((int(match[1]) + 1 for match in matches), default=0)
