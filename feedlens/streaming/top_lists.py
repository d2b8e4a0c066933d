"""Update a stored top-N list incrementally, avoiding a full table scan for most batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, isnull, lit, when

from feedlens.operators.joins import semi_join
from feedlens.operators.ranking import top_n
from feedlens.storage.scratch import materialize_with_metrics
from feedlens.storage.table_set import TableSet

LIST_TABLE = "list"


@dataclass(frozen=True)
class StoredTopList:
    """The top `limit` rows of a changing table. `from_scratch` recomputes them with a full scan."""

    tables: TableSet
    order: Sequence[Column]
    limit: int
    from_scratch: Callable[[], DataFrame]

    def read(self) -> DataFrame:
        """Return the list as of the last committed batch."""
        committed = TableSet(self.tables.spark, self.tables.folder)
        return (
            committed.read(LIST_TABLE)
            if LIST_TABLE in committed
            else self.from_scratch()
        )

    def update(self, batch_top_n: DataFrame, changed_keys: DataFrame) -> None:
        """Drop stored rows matching `changed_keys` and merge in the batch's top-N rows."""
        merged = (
            self._merged(batch_top_n, changed_keys)
            if LIST_TABLE in self.tables
            else None
        )
        self.tables.replace(
            LIST_TABLE, self.from_scratch() if merged is None else merged
        )

    def _merged(
        self, batch_top_n: DataFrame, changed_keys: DataFrame
    ) -> DataFrame | None:
        """Return the merged list, or None if a full recompute is required.

        Unchanged rows outside the stored list cannot outrank its last row, so a recompute is
        needed only if fewer than `limit` valid rows remain at or above that row.
        """
        (key,), order, limit = changed_keys.columns, self.order, self.limit
        stored = self.tables.read(LIST_TABLE).withColumn("listed", lit(True))
        stale_keys = semi_join(changed_keys, key, stored, key).withColumn(
            "outdated", lit(True)
        )
        candidates = stored.join(stale_keys, key, "left").unionByName(
            batch_top_n, allowMissingColumns=True
        )
        merged, metrics = materialize_with_metrics(
            top_n(candidates, [*order, asc_nulls_first("listed")], 2 * limit),
            listed_rows=count("listed"),
            outdated_rows=count("outdated"),
            certain_rows=F.max(when(col("listed"), col("position"))),
        )
        was_full = metrics["listed_rows"] == limit > 0
        if was_full and metrics["certain_rows"] - metrics["outdated_rows"] < limit:
            return None
        return top_n(merged.where(isnull("outdated")), order, limit).select(
            *batch_top_n.columns
        )
