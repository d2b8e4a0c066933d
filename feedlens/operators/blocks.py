"""Skew-aware many-to-many joins, partitioned by output size."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feedlens.operators.groups import max_group_rows
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.tasks import choose_task_count
from feedlens.storage.scratch import materialize

# Matching two rows is far cheaper than sorting one, so the per-task row limit is scaled by this factor.
MATCHES_PER_ROW = 20


def blocked_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, bounding the output rows that any one key produces in a task.

    Adaptive query execution detects skew by input size, so it misses keys with few rows but
    many matches. This join counts the matches first, sizes the partition count to fit, and
    splits each hot key into a grid of blocks. It reads both sides more than once.
    """
    spark = left.sparkSession
    matches_per_task = MATCHES_PER_ROW * max_group_rows(spark)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        count_if("_left").alias("_height"), count_if(~col("_left")).alias("_width")
    )
    matches = col("_height").cast("double") * col("_width")
    total_matches, max_matches = (
        key_counts.agg(F.sum(matches), F.max(matches)).fillna(0).first()
    )

    join_keys = list(keys)
    if max_matches > matches_per_task:
        block_size = isqrt(matches_per_task)
        block_counts = {
            name: ceil(col(name) / block_size) for name in ("_height", "_width")
        }
        grids = materialize(
            key_counts.where(matches > matches_per_task).withColumns(block_counts)
        )
        left = _replicate_to_grid(
            left, grids, keys, dealt_over="_height", copied_over="_width"
        )
        right = _replicate_to_grid(
            right, grids, keys, dealt_over="_width", copied_over="_height"
        )
        join_keys += ["_height", "_width"]
    if total_matches > matches_per_task:
        left = left.repartition(
            choose_task_count(spark, total_matches / matches_per_task), *join_keys
        )
    return left.join(right, join_keys).drop("_height", "_width")


def add_column_suffix(
    df: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Append `suffix` to every column name not in `keep`, to disambiguate one side of a self-join."""
    return df.toDF(*(name if name in keep else name + suffix for name in df.columns))


def blocked_self_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join `df` using `blocked_join`, suffixing non-key columns with '_a' and '_b'."""
    return blocked_join(
        add_column_suffix(df, "_a", keys), add_column_suffix(df, "_b", keys), keys
    )


def _replicate_to_grid(
    df: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    dealt_over: str,
    copied_over: str,
) -> DataFrame:
    """Salt each row along the `dealt_over` axis of its key's grid and replicate it along `copied_over`."""
    with_grid_size = join_group_aggregates(df, grids, keys, "left").fillna(
        1, [dealt_over, copied_over]
    )
    salt = pmod(xxhash64(*df.columns), dealt_over)
    replica_index = explode(sequence(lit(0), col(copied_over) - 1))
    return with_grid_size.withColumn(dealt_over, salt).withColumn(
        copied_over, replica_index
    )
