"""Skew-tolerant running aggregates, row numbers and exact medians per group.

A window function processes each group in a single task, so `GroupSpec` uses a plain window only
when every group is known to be small. Otherwise it range-partitions the rows into slices of
similar size and runs the window per slice, seeded with a carry-over row that aggregates the
group's preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    nvl2,
    spark_partition_id,
)

from feedlens.operators.joins import join_group_aggregates
from feedlens.storage.scratch import materialize

GROUP_ROWS_SETTING = "spark.feedlens.maxGroupRows"
DEFAULT_GROUP_ROWS = 200_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows. Re-aggregating partial results must give the same value."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    if_none: int | None = None


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum of `value` over preceding rows, defaulting to 0."""
    return RunningAggregate(value, F.sum, if_none=0)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of `value` over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of `value` over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min)


@dataclass(frozen=True)
class GroupSpec:
    """Grouping `keys`, and whether groups must be `sliced` because one may not fit in a task."""

    keys: tuple[str, ...]
    sliced: bool

    @classmethod
    def measured(cls, df: DataFrame, *keys: str) -> GroupSpec:
        """Build a spec from the group sizes of `df`, reusable wherever groups are no larger."""
        group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
        max_group_size = group_sizes.agg(F.max("_rows")).first()[0] or 0
        return cls(keys, sliced=max_group_size > max_group_rows(df.sparkSession))

    def before(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each group, excluding the current row.

        Rows that tie on `order_by` are ordered arbitrarily and are never split across slices.
        """
        if not self.sliced:
            return _with_running_aggregates(df, self.keys, order_by, aggregates)
        # Range boundaries are sampled, so materialize the slices before reading them twice.
        sliced_df = materialize(
            df.repartitionByRange(*self.keys, *order_by).withColumn(
                "_slice", spark_partition_id()
            )
        )
        seeded_df = sliced_df.unionByName(
            self._carried(sliced_df, aggregates), allowMissingColumns=True
        )
        is_input_row = isnull("_earlier_slices")
        seeded_aggregates = {
            name: replace(agg, value=nvl2("_earlier_slices", name, agg.value))
            for name, agg in aggregates.items()
        }
        result_df = _with_running_aggregates(
            seeded_df,
            [*self.keys, "_slice"],
            [is_input_row, *order_by],
            seeded_aggregates,
        )
        return result_df.where(is_input_row).select(*df.columns, *aggregates)

    def numbered(
        self, df: DataFrame, order_by: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        """Add a one-based row number within each group."""
        indexed_df = self.before(df, order_by, **{output_col: total(lit(1))})
        return indexed_df.withColumn(output_col, col(output_col) + 1)

    def median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Return the exact median of `value_col` for each group with a non-null value."""
        values_df = df.select(*self.keys, value_col).where(col(value_col).isNotNull())
        median_expr = F.median(value_col).alias(output_col)
        if not self.sliced:
            return values_df.groupBy(*self.keys).agg(median_expr)
        values_df = materialize(values_df)
        group_sizes = values_df.groupBy(*self.keys).agg(count("*").alias("_size"))
        large_groups = materialize(
            group_sizes.where(col("_size") > max_group_rows(df.sparkSession))
        )
        small_group_values = join_group_aggregates(
            values_df, large_groups, self.keys, "left_anti"
        )
        middle_values = self._middle_values(
            join_group_aggregates(values_df, large_groups, self.keys), value_col
        )
        return (
            small_group_values.unionByName(middle_values)
            .groupBy(*self.keys)
            .agg(median_expr)
        )

    def _middle_values(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return the one or two distinct middle values of each group, given its `_size`."""
        value_counts = df.groupBy(*self.keys, "_size", value_col).agg(
            count("*").alias("_equal")
        )
        cumulative_counts = self.before(
            value_counts, [value_col], _smaller=total("_equal")
        )
        is_middle_value = "_size between 2 * _smaller and 2 * (_smaller + _equal)"
        return cumulative_counts.where(is_middle_value).select(*self.keys, value_col)

    def _carried(
        self, sliced_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Build a carry-over row for each slice after a group's first, aggregating prior slices."""
        partials_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_aggregates = {
            name: replace(agg, value=name) for name, agg in aggregates.items()
        }
        carry_aggregates["_earlier_slices"] = total(lit(1))
        return _with_running_aggregates(
            partials_df, self.keys, ["_slice"], carry_aggregates
        ).where("_earlier_slices > 0")


WHOLE_TABLE = GroupSpec(keys=(), sliced=True)


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: coalesce(agg.aggregate(agg.value).over(window), lit(agg.if_none))
            for name, agg in aggregates.items()
        }
    )
