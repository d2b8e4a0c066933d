"""Archive old, unstarred entries from the working table that every refresh reads.

The site shows only starred entries, so building it from the working table gives the same result
as building it from all entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedlens import defaults
from feedlens.functions.times import timestamp_literal, utc_month
from feedlens.sources.schemas import SCHEMAS
from feedlens.sources.tables import read_table
from feedlens.storage.files import join_path, make_folder
from feedlens.storage.scratch import resolve_output_folder
from feedlens.storage.table_set import TableSet

WORKING, RUNS = "entries", "archive_runs"


def is_archivable(cutoff: datetime) -> Column:
    """Return a non-null predicate matching unstarred entries last changed before `cutoff`."""
    is_old = (col("changed_at") < timestamp_literal(cutoff)).eqNullSafe(True)
    return is_old & ~col("starred").eqNullSafe(True)


class EntryArchive:
    """A working table of entries and a plain Parquet `archive` folder partitioned by month.

    A run records its cutoff, appends rows to the archive, and commits the remaining working table.
    Archived rows become visible only on that commit, so every ID is always in exactly one table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.state = TableSet(spark, folder)
        self._archive_dir = join_path(self.state.folder, "archive")

    def create(self, entries: DataFrame) -> None:
        """Create the working table if it does not exist."""
        if WORKING not in self.state:
            self.state.replace(WORKING, entries)
            self.state.commit()

    def working(self) -> DataFrame:
        """Return the entries that have not been archived."""
        return self.state.read(WORKING)

    def archived(self) -> DataFrame:
        """Return entries archived by committed runs, with `archive_month` and `archived_run`."""
        return self._delivered().where(col("archived_run") <= self._runs["finished"])

    def move_before(self, cutoff: datetime) -> None:
        """Archive eligible rows in a new run. No run is recorded if there are none.

        An interrupted run is completed first, using its original cutoff.
        """
        self.state.reload()
        if pending_cutoff := self._runs.get("open_cutoff"):
            self._finish_run(datetime.fromisoformat(pending_cutoff), resumed=True)
        if not self.working().where(is_archivable(cutoff)).isEmpty():
            self._runs["open_cutoff"] = cutoff.isoformat()
            self.state.commit()
            self._finish_run(cutoff, resumed=False)

    @property
    def _runs(self) -> dict:
        return self.state.notes.setdefault(RUNS, {"finished": 0})

    def _delivered(self) -> DataFrame:
        make_folder(self._archive_dir)
        schema = f"{SCHEMAS['entries'].toDDL()}, archive_month date, archived_run long"
        return self.state.spark.read.schema(schema).parquet(self._archive_dir)

    def _finish_run(self, cutoff: datetime, resumed: bool) -> None:
        run_id = self._runs["finished"] + 1
        to_archive = self.working().where(is_archivable(cutoff))
        if resumed:
            to_archive = to_archive.join(
                self._delivered().where(col("archived_run") == run_id),
                "id",
                "left_anti",
            )
        partition_columns = {
            "archive_month": utc_month("changed_at"),
            "archived_run": lit(run_id),
        }
        rebalanced = to_archive.withColumns(partition_columns).hint(
            "rebalance", "archive_month"
        )
        rebalanced.write.mode("append").partitionBy(*partition_columns).parquet(
            self._archive_dir
        )
        self.state.replace(WORKING, self.working().where(~is_archivable(cutoff)))
        self.state.notes[RUNS] = {"finished": run_id}
        self.state.commit()


def run_entries_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = defaults.ARCHIVE_CUTOFFS,
) -> DataFrame:
    """Archive old, unstarred entries from a stored copy and report each entry's location."""
    archive = EntryArchive(spark, resolve_output_folder(spark, "archive", output_dir))
    archive.create(read_table(spark, data_dir, "entries"))
    for cutoff in cutoffs:
        archive.move_before(cutoff)
    all_entries = archive.working().unionByName(
        archive.archived(), allowMissingColumns=True
    )
    return all_entries.select(
        *SCHEMAS["entries"].names, "archived_run", "archive_month"
    )
