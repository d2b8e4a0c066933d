"""Exact per-group top-N lists, maintained incrementally under inserts, updates and deletes.

Each group stores its top N, a buffer of the next best members, and a `floor`: the highest rank it
has evicted. Invariant: `items` holds every member ranked above the floor, best first. Vacancies
are therefore filled from the buffer, and new items at or below the floor are ignored. A group is
recomputed from all its members only when `items` can no longer fill its top N.

An item is a struct that contains the member's `id` and whose first field is a unique `rank`
(higher is better).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from feedlens.operators.joins import join_group_aggregates, null_safe_semi_join
from feedlens.operators.ranking import top_n_per_group
from feedlens.settings import require_non_negative_int
from feedlens.storage.scratch import materialize_with_metrics


@dataclass(frozen=True)
class BufferedTopN:
    """The top `limit` items per nullable `group` key, plus a buffer of up to `spare` items."""

    group: str
    limit: int
    spare: int

    def __post_init__(self) -> None:
        require_non_negative_int("limit", self.limit)
        require_non_negative_int("spare", self.spare)

    def listed(self, items: Column | str = "items") -> Column:
        """Return the top `limit` items, excluding the buffer."""
        return F.slice(items, 1, self.limit)

    def of(self, members: DataFrame) -> DataFrame:
        """Build the state (`group`, `items`, `floor`) from all members' (`group`, `item`) rows."""
        null_floor = lit(None).cast(members.schema["item"].dataType["rank"].dataType)
        return self._trimmed(members.withColumn("floor", null_floor))

    def updated(
        self,
        state_df: DataFrame,
        changes: DataFrame,
        load_members: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the new state of the groups affected by `changes`.

        Groups missing from `state_df` are treated as empty. A change upserts the `item` of member
        `id` in a `group`, or deletes it if `item` is null; the highest `version` wins.
        `load_members` is called only for groups whose buffer is exhausted, and must return all
        their members with the changes applied.
        """
        group_col = self.group
        state_df = null_safe_semi_join(state_df, changes.select(group_col))
        stored_items = state_df.select(
            group_col, explode("items").alias("item")
        ).select("*", "item.id")
        members = (
            stored_items.unionByName(changes, allowMissingColumns=True)
            .groupBy(group_col, "id")
            .agg(max_by("item", struct("version")).alias("item"))
        )
        members_with_floor = join_group_aggregates(
            members, state_df.select(group_col, "floor"), [group_col], "left"
        )
        item_above_floor = expr("if(floor is null or item.rank > floor, item, null)")
        is_exhausted = isnotnull("floor") & (size("items") < self.limit)
        new_state_df, metrics = materialize_with_metrics(
            self._trimmed(members_with_floor.withColumn("item", item_above_floor)),
            exhausted=count_if(is_exhausted),
        )
        if not metrics["exhausted"]:
            return new_state_df
        exhausted_groups = new_state_df.where(is_exhausted).select(group_col)
        recomputed_df = self.of(
            load_members(exhausted_groups).unionByName(
                exhausted_groups, allowMissingColumns=True
            )
        )
        return new_state_df.where(~is_exhausted).unionByName(recomputed_df)

    def _trimmed(self, candidates: DataFrame) -> DataFrame:
        """Keep the top `limit + spare` items per group and update its floor.

        Null items sort last and are not collected, but they preserve the row of an emptied group.
        """
        capacity = self.limit + self.spare
        ranked_df = top_n_per_group(
            candidates, [self.group], [desc_nulls_last("item.rank")], capacity + 1
        )
        is_retained = col("position") <= capacity
        return ranked_df.groupBy(self.group).agg(
            sort_array(collect_list(when(is_retained, col("item"))), asc=False).alias(
                "items"
            ),
            F.max(coalesce(when(~is_retained, col("item.rank")), "floor")).alias(
                "floor"
            ),
        )
