"""Top-N and ranking operators that avoid sorting a full table or skewed group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)

from feedlens.operators.groups import GroupSpec
from feedlens.settings import require_non_negative_int

SortOrder = Sequence[Column | str]


def top_n(
    df: DataFrame, order_by: SortOrder, limit: int, output_col: str = "position"
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1. Each task emits at most `limit` rows."""
    require_non_negative_int("limit", limit)
    top_df = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.withColumn(output_col, monotonically_increasing_id() + 1)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1.

    Spark's window group limit optimisation truncates each group before the shuffle, so skewed
    groups add no cost. It applies only to small limits; for larger ones, skewed groups are split
    across tasks instead.
    """
    require_non_negative_int("limit", limit)
    group_limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit >= int(group_limit_threshold):
        ranked_df = GroupSpec.measured(df, *keys).numbered(df, order_by, output_col)
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked_df = df.withColumn(output_col, row_number().over(window))
    return ranked_df.where(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("long")
    )


def rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a one-based rank by descending `count_col`. Ties share a rank, as in SQL RANK.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) + 1
    distinct values: under 1.5 million when n is a trillion.
    """
    window = Window.orderBy(desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        df.groupBy(count_col)
        .agg(count("*").alias("_tied"))
        .select(
            count_col,
            (coalesce(F.sum("_tied").over(window), lit(0)) + 1).alias(output_col),
        )
    )
    return df.join(broadcast(ranks), count_col).select(*df.columns, output_col)
