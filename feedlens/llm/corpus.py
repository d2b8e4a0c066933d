"""Corpus table readers, and the column expressions and join helpers shared across operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from feedlens.settings import SettingsError
from feedlens.sources.tables import table_location
from feedlens.storage.files import join_path
from feedlens.storage.scratch import materialize_with_count

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_ROWS = 500_000
SMALL_TABLE_BYTES = 64 * 1024 * 1024


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table from `data_dir`."""
    return spark.read.parquet(table_location(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few input files, which would otherwise run as one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if size_bytes <= SMALL_TABLE_BYTES and 0 < len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError("set TOKENIZER_DIR to the folder of the vocabulary files")
    return join_path(folder, name)


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    A null `doc_id` belongs to no fold.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def hash_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda in `func` reads it."""
    return transform(array(value), func)[0]


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if `row_count` is small, and a sort-merge join otherwise.

    Assumes that `df` is narrow, with only a few numeric values per row.
    """
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def balanced_sample(df: DataFrame, label: str, size: int) -> DataFrame:
    """Sample about `size` labelled rows by the hash of `doc_id`, with an equal quota per label.

    A label with fewer rows than its quota keeps all of them.
    """
    per_label_df = df.groupBy(label).agg(count("*").alias("_rows")).dropna()
    counts_df, num_labels = materialize_with_count(per_label_df)
    is_sampled = hash_uniform(lit(label), "doc_id") * col("_rows") * num_labels < size
    return (
        df.join(broadcast_if_small(counts_df, num_labels), label)
        .where(is_sampled)
        .drop("_rows")
    )
