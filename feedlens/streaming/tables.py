"""Maintain the reader tables incrementally from their change logs.

The state store holds the latest change for each id, so the tables are unaffected by arrival order,
duplicates and micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, max_by, struct, when

from feedlens.operators.changes import ENTRY_LOG, FEED_LOG, ChangeLog
from feedlens.settings import BLANK_ICON, Limits
from feedlens.sources.schemas import SCHEMAS
from feedlens.sources.tables import ReaderTables, read_stream
from feedlens.storage.batch_log import BatchLog, latest
from feedlens.storage.scratch import resolve_output_folder
from feedlens.streaming.job import StreamStep, StreamJob, union_by_name


class ReaderJob(StreamJob):
    """A streaming job that applies the change logs in `logs` to the `base` tables."""

    logs: tuple[ChangeLog, ...]

    def __init__(
        self,
        base: ReaderTables,
        state_dir: str,
        limits: Limits = Limits(),
        default_icon: str = BLANK_ICON,
    ) -> None:
        super().__init__(base.feeds.sparkSession, state_dir)
        self.base = base
        self.limits = limits
        self.default_icon = default_icon

    @classmethod
    def caught_up(
        cls, spark: SparkSession, data_dir: str, state_dir: str | None
    ) -> DataFrame:
        """Run the job on `data_dir` and return its result. Reuse `state_dir` to resume."""
        base = ReaderTables.from_folder(spark, data_dir)
        return cls(
            base, resolve_output_folder(spark, cls.name, state_dir)
        ).catch_up_with(data_dir)

    def changes(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return a streaming DataFrame for each of the job's change logs in `data_dir`."""
        return [
            read_stream(self.spark, data_dir, log.name, files_per_batch)
            for log in self.logs
        ]

    def catch_up_with(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Run `catch_up` on the change logs in `data_dir`."""
        return self.catch_up(*self.changes(data_dir, files_per_batch))

    def star_moves(
        self, changes: DataFrame, columns: Sequence[str]
    ) -> tuple[BatchLog, StreamStep]:
        """Return a log of added, updated and removed stars, and the step that writes it.

        `was` holds the feed_id under which the entry was previously starred, and `star` holds its
        current `columns`. Each is null if the entry is not starred at that point. The log is
        seeded with the starred entries in `base`.
        """
        star = when(col("starred"), struct(*columns)).alias("star")

        def load_initial_stars() -> DataFrame:
            null_cols = expr("bigint(null) change_id"), expr(
                "null::struct<feed_id long> was"
            )
            return self.base.entries.where("starred").select("id", *null_cols, star)

        log = self.log("star_moves", load_initial_stars)
        star_feed = when(isnotnull("star"), struct("star.feed_id")).alias("place")
        emitted = log.stream().select(
            "id", struct("change_id", star_feed).alias("reported")
        )
        entries = changes.withColumnRenamed("entry_id", "id")
        entries = entries.withColumn("starred", expr("op != 'delete' and starred"))
        incoming = entries.select("id", struct("change_id", star).alias("newest"))
        latest_change = max_by("newest", "newest.change_id").alias("newest")
        deltas = (
            union_by_name(incoming, emitted)
            .groupBy("id")
            .agg(latest_change, F.max("reported").alias("reported"))
            .where("not newest.change_id <=> reported.change_id")
            .selectExpr(
                "id", "newest.change_id", "reported.place as was", "newest.star"
            )
            .where("was is not null or star is not null")
        )
        return log, StreamStep(deltas, log.append, fed_back=True)


class LiveTable(ReaderJob):
    """Applies a single change log to its table. Subclasses may derive a report from it."""

    @cached_property
    def winners(self) -> BatchLog:
        """Log of the latest change per id, re-emitted whenever a batch contains that id."""
        (log,) = self.logs
        schema = f"{SCHEMAS[log.table].toDDL()}, change_id long, op string"
        return self.empty_log("winning_changes", schema)

    def steps(self, changes: DataFrame) -> list[StreamStep]:
        return [StreamStep(self.logs[0].winners(changes), self.winners.append)]

    def result(self) -> DataFrame:
        return self.table()

    def table(self) -> DataFrame:
        """Return a snapshot with the changes processed so far. Later changes don't affect it."""
        return self.logs[0].overlaid(
            self._unchanged(), latest(self.winners.read(), "id")
        )

    def _unchanged(self) -> DataFrame:
        return getattr(self.base, self.logs[0].table)


class LiveFeeds(LiveTable):
    """Maintains the feeds table."""

    name = "feeds"
    logs = (FEED_LOG,)


class LiveStars(LiveTable):
    """Maintains starred or changed entries. The much larger full table is scanned only once."""

    name = "stars"
    logs = (ENTRY_LOG,)

    def _unchanged(self) -> DataFrame:
        initial_stars = self.log(
            "first_stars", lambda: self.base.entries.where("starred")
        )
        return initial_stars.read().drop("batch")
