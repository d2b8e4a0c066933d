"""Point-in-interval matching that avoids a pairwise range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from feedlens.operators.groups import GroupSpec, total
from feedlens.operators.joins import join_group_aggregates
from feedlens.storage.scratch import materialize, materialize_with_metrics

# On equal timestamps, starts sort first and ends sort last, making both bounds inclusive.
START, POINT, END = 0, 1, 2


def find_latest_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    key_col: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return the latest covering interval, by start then end, for each distinct key and time.

    The result has the four named columns and omits uncovered points. Joining on `key_col` would
    compare every point with every interval of a hot key. Instead, each key's points are indexed,
    turning each interval into an index range. As in a segment tree, ranges are decomposed into
    aligned power-of-two blocks. Each block keeps only its latest interval, and each point looks
    up the one block per level that contains it.
    """
    events = materialize(
        _build_indexed_events(points, intervals, key_col, time_col, start_col, end_col)
    )
    index_ranges, metrics = materialize_with_metrics(
        events.where(col("kind") != POINT)
        .groupBy(key_col, "interval")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
        .where("low < high"),
        longest=F.max(col("high") - col("low")),
    )
    levels = range((metrics["longest"] or 1).bit_length())

    range_blocks = array_compact(
        array(*(block for level in levels for block in _boundary_blocks(level)))
    )
    latest_per_block = (
        index_ranges.select(key_col, "interval", inline(range_blocks))
        .groupBy(key_col, "level", "block")
        .agg(F.max("interval").alias("interval"))
    )
    containing_blocks = array(
        *(_block_key(level, shiftright("number", level)) for level in levels)
    )
    probes = events.where(col("kind") == POINT).select(
        key_col, time_col, inline(containing_blocks)
    )
    return (
        join_group_aggregates(probes, latest_per_block, [key_col, "level", "block"])
        .groupBy(key_col, time_col)
        .agg(F.max("interval").alias("interval"))
        .select(key_col, time_col, "interval.*")
    )


def _build_indexed_events(
    points: DataFrame,
    intervals: DataFrame,
    key_col: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Union points and interval bounds, adding `number`: the count of preceding points per key."""
    bounds = array(
        *(
            struct(col(bound_col).alias(time_col), lit(kind).alias("kind"))
            for bound_col, kind in ((start_col, START), (end_col, END))
        )
    )
    valid_intervals = (
        intervals.where(col(start_col) <= col(end_col))
        .select(key_col, start_col, end_col)
        .distinct()
    )
    point_events = points.select(key_col, time_col, lit(POINT).alias("kind")).distinct()
    events = valid_intervals.select(
        key_col, struct(start_col, end_col).alias("interval"), inline(bounds)
    )
    events = events.unionByName(point_events, allowMissingColumns=True)
    is_point = (col("kind") == POINT).cast("long")
    group_spec = GroupSpec.measured(events, key_col)
    return group_spec.before(
        events, [time_col, "kind", "interval"], number=total(is_point)
    )


def _boundary_blocks(level: int) -> list[Column]:
    """Return the blocks at `level` on either edge of [low, high) that no larger block covers."""
    first_block = shiftright(col("low") + (2**level - 1), level)
    end_block = shiftright("high", level)
    has_full_block = first_block < end_block
    return [
        when(has_full_block & (first_block % 2 == 1), _block_key(level, first_block)),
        when(has_full_block & (end_block % 2 == 1), _block_key(level, end_block - 1)),
    ]


def _block_key(level: int, index: Column) -> Column:
    return struct(lit(level).alias("level"), index.alias("block"))
