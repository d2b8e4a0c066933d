"""Range partitioning and manifest-based commits for datasets of key-ordered files."""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, from_json, get, lit, when

from feedlens.llm.corpus import hash_uniform
from feedlens.operators.tasks import MAX_TASKS
from feedlens.storage.files import join_path, is_file, write_file
from feedlens.storage.scratch import materialize, materialize_with_metrics

MANIFEST_FILE = "manifest.jsonl"
SAMPLES_PER_RANGE = 32
ROW_OVERHEAD_BYTES = 256


class DatasetError(ValueError):
    """A dataset's files are corrupt, or its folder is in an invalid state."""


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of an integer key. `firsts` holds the lower bounds of all but range 0."""

    firsts: tuple[int, ...]

    @classmethod
    def measured(
        cls, df: DataFrame, key: str, row_size: Column, range_bytes: int
    ) -> KeyRanges:
        """Compute ranges of about `range_bytes` each, or larger if needed to stay within MAX_TASKS.

        Spark's own range boundaries vary between runs. These are deterministic: keys are sampled
        by hash, weighted by `row_size`, so the boundaries depend only on the data.
        """
        weight = (coalesce(row_size, lit(0)).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "weight"
        )
        weighted, metrics = materialize_with_metrics(
            df.select(col(key).alias("key"), weight).dropna(),
            bytes=coalesce(F.sum("weight"), lit(0)),
        )
        num_ranges = min(ceil(metrics["bytes"] / range_bytes), MAX_TASKS)
        if num_ranges <= 1:
            return cls(())
        bytes_per_sample = metrics["bytes"] / (num_ranges * SAMPLES_PER_RANGE)
        sampled = weighted.where(
            hash_uniform("key") * bytes_per_sample < col("weight")
        ).select("key")
        keys = sorted(sampled.distinct().toArrow()["key"].to_pylist())
        split_indices = {
            len(keys) * range_id // num_ranges for range_id in range(1, num_ranges)
        } - {0}
        return cls(tuple(keys[index] for index in sorted(split_indices)))

    def __len__(self) -> int:
        return len(self.firsts) + 1

    def number(self, key: Column) -> Column:
        """Return the index of the range containing `key`, by binary search. Null maps to 0."""
        boundaries = from_json(lit(json.dumps(self.firsts)), "array<long>")
        strides = lit([1 << bit for bit in reversed(range(len(self).bit_length()))])

        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(boundaries, index + stride - 1) <= key
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(strides, lit(0), advance)

    def sort(self, df: DataFrame, key: str, *tiebreakers: Column | str) -> DataFrame:
        """Add a `range` column, repartition to one partition per range, and sort each partition."""
        with_range = df.withColumn("range", self.number(col(key)))
        return with_range.repartitionById(len(self), "range").sortWithinPartitions(
            key, *tiebreakers
        )


def require_uncommitted(folder: str) -> None:
    """Raise if `folder` holds a committed dataset. Files from an aborted run may be overwritten."""
    if is_file(join_path(folder, MANIFEST_FILE)):
        raise DatasetError(f"{folder} already holds a dataset")


def commit(files: DataFrame, folder: str) -> None:
    """Run the write tasks behind `files` (one row per file), then write the manifest.

    Tasks write to temporary names and rename, and retries are idempotent. Readers rely only on the
    manifest, so the commit is atomic.
    """
    entries = (
        row.asDict() for row in materialize(files).orderBy("name").toLocalIterator()
    )
    write_file(
        join_path(folder, MANIFEST_FILE),
        (f"{json.dumps(entry)}\n".encode() for entry in entries),
    )


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest of a committed dataset."""
    if not is_file(join_path(folder, MANIFEST_FILE)):
        raise DatasetError(f"{folder} holds no finished dataset")
    return spark.read.schema(schema).json(
        join_path(folder, MANIFEST_FILE), mode="FAILFAST"
    )
