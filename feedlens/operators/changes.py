"""Apply change data capture (CDC) logs to the feeds and entries tables.

The change with the highest change_id wins for each id, so the result is independent of arrival
order, duplicates and batch boundaries. A 'delete' removes the row; any other operation is a
full-row upsert. Changes do not cascade.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from feedlens.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class ChangeLog:
    """A change log named `name`, whose `key` column references the ids of `table`."""

    name: str
    table: str
    key: str

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per id, with the table's columns, `change_id` and `op`."""
        value_cols = [name for name in SCHEMAS[self.table].names if name != "id"]
        latest_change = max_by(struct(*value_cols, "change_id", "op"), "change_id")
        changes_by_id = changes.groupBy(col(self.key).alias("id"))
        return changes_by_id.agg(latest_change.alias("winner")).select("id", "winner.*")

    def surviving(self, latest_changes: DataFrame) -> DataFrame:
        """Filter out deletes and project the remaining changes to the table's schema."""
        return latest_changes.where(col("op") != "delete").select(
            *SCHEMAS[self.table].names
        )

    def overlaid(self, base_df: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Apply deduplicated upserts and deletes to `base_df`."""
        unchanged_df = base_df.join(latest_changes.select("id"), "id", "left_anti")
        return unchanged_df.unionByName(self.surviving(latest_changes))

    def applied(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Deduplicate a raw change log and apply it to `base_df`."""
        return self.overlaid(base_df, self.winners(changes))

    def merged(self, stored_changes: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Merge two deduplicated change sets, keeping the latest change per id.

        A null change_id ranks lowest. Deletes are retained as tombstones so that an older change
        cannot restore a deleted row.
        """
        stored_versions = stored_changes.selectExpr(
            "id as other_id", "change_id as other_change"
        ).dropna()
        is_outdated = expr("id = other_id and change_id <= other_change")
        newer_changes = latest_changes.join(stored_versions, is_outdated, "left_anti")
        return stored_changes.join(
            newer_changes.select("id"), "id", "left_anti"
        ).unionByName(newer_changes)


FEED_LOG = ChangeLog(name="feed_changes", table="feeds", key="feed_id")
ENTRY_LOG = ChangeLog(name="entry_changes", table="entries", key="entry_id")
