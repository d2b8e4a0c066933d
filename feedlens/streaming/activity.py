"""User activity from the entry change stream: hourly counts and reading sessions."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    unix_micros,
    when,
)

from feedlens.functions.times import MINUTE, micros_between, add_micros, utc_hour
from feedlens.operators.groups import GroupSpec, running_max
from feedlens.operators.joins import join_group_aggregates
from feedlens.plans.lookups import with_owner
from feedlens.sources.tables import read_stream, read_table
from feedlens.storage.batch_log import BatchLog, latest
from feedlens.storage.scratch import materialize, resolve_output_folder
from feedlens.streaming.job import (
    StreamStep,
    StreamJob,
    build_append_step,
    get_min_time_micros,
    build_state_lookup_step,
    union_by_name,
)

SESSION_GAP = 30 * MINUTE

HOURLY_COUNTS = {
    "inserts": "op = 'insert'",
    "updates": "op = 'update'",
    "deletes": "op = 'delete'",
    "starred_changes": "op != 'delete' and starred",
}


class OwnerAttributionJob(StreamJob):
    """Base class for jobs that attribute changes to feed owners kept in Spark's state store."""

    def __init__(self, feeds: DataFrame, state_dir: str) -> None:
        super().__init__(feeds.sparkSession, state_dir)
        self._feeds = feeds

    @abstractmethod
    def attributed(self, changes: DataFrame, feeds: DataFrame) -> DataFrame:
        """Return the rows to log for a batch of new changes, given their feeds' id and user_id."""

    def attributing(self, log: BatchLog, changes: DataFrame) -> StreamStep:
        """Build the step that deduplicates changes and appends the `attributed` rows to `log`."""
        owners = self.log(
            "feed_owners", lambda: self._feeds.select("id", "user_id")
        ).stream()
        deduped = changes.dropDuplicates(["change_id"])
        feed_ids = changes.selectExpr("feed_id as id")
        return build_state_lookup_step(log, deduped, feed_ids, owners, self.attributed)


class HourlyActivity(OwnerAttributionJob):
    """Counts entry inserts, updates and deletes per user and UTC hour.

    A null user_id forms its own group. Each batch is pre-aggregated per feed and hour before the
    owner join, so a high-volume feed doesn't skew the join.
    """

    name = "hourly_activity"
    columns = "user_id long, hour_start timestamp" + "".join(
        f", {n} long" for n in HOURLY_COUNTS
    )

    def steps(self, changes: DataFrame) -> list[StreamStep]:
        hour = utc_hour("changed_at").alias("hour_start")
        projected = changes.select("change_id", "op", "feed_id", "starred", hour)
        increments = self.empty_log("increments", self.columns)
        totals_step = StreamStep(_sum_by_hour(increments.stream()), self._hours.append)
        return [self.attributing(increments, projected), totals_step]

    def attributed(self, changes: DataFrame, feeds: DataFrame) -> DataFrame:
        counts = (
            count_if(expr(predicate)).alias(name)
            for name, predicate in HOURLY_COUNTS.items()
        )
        per_feed = changes.groupBy("feed_id", "hour_start").agg(*counts)
        return _sum_by_hour(with_owner(per_feed, feeds, "left"))

    def result(self) -> DataFrame:
        return latest(self._hours.read(), "user_id", "hour_start")

    @cached_property
    def _hours(self) -> BatchLog:
        return self.empty_log(self.name, self.columns)


class ReadingSessions(OwnerAttributionJob):
    """Sessionizes each user's entry updates. Inactivity longer than `gap` ends a session.

    A late change can merge two sessions, which Spark's session windows support only with a
    watermark or in complete output mode. Instead, each batch recomputes a user's sessions from the
    earliest one it could affect, and logs a tombstone (changes = 0) for those that were merged
    away. Both logs also store their timestamp as `micros`, so Parquet predicate pushdown can skip
    older files.
    """

    name = "reading_sessions"
    key = ("user_id", "session_start")

    def __init__(
        self, feeds: DataFrame, state_dir: str, gap_micros: int = SESSION_GAP
    ) -> None:
        super().__init__(feeds, state_dir)
        self.gap = gap_micros

    def steps(self, changes: DataFrame) -> list[StreamStep]:
        updates = changes.where(col("op") == "update")
        updates = updates.select(
            "change_id", "feed_id", "entry_id", "starred", "changed_at"
        )
        recompute_step = build_append_step(
            self._log, self._reads.stream(), self._redone
        )
        return [self.attributing(self._reads, updates), recompute_step]

    def attributed(self, changes: DataFrame, feeds: DataFrame) -> DataFrame:
        return with_owner(changes, feeds).withColumn(
            "micros", unix_micros("changed_at")
        )

    def result(self) -> DataFrame:
        return self._standing(self._log.read())

    @cached_property
    def _reads(self) -> BatchLog:
        columns = "change_id long, entry_id long, starred boolean, changed_at timestamp"
        return self.empty_log("reads", f"user_id long, {columns}, micros long")

    @cached_property
    def _log(self) -> BatchLog:
        time_columns = "session_start timestamp, session_end timestamp"
        count_columns = "changes long, entry_count long, starred_entries long"
        return self.empty_log(
            self.name, f"user_id long, {time_columns}, {count_columns}, micros long"
        )

    def _standing(self, log_rows: DataFrame) -> DataFrame:
        return latest(log_rows, *self.key).where("changes > 0").drop("micros")

    def _redone(self, batch: DataFrame) -> DataFrame | None:
        min_micros = get_min_time_micros(batch, "changed_at")
        if min_micros is None:
            return None
        cutoffs = batch.groupBy("user_id").agg(F.min("changed_at").alias("since"))
        recent = self._standing(
            self._log.read().where(col("micros") >= min_micros - self.gap)
        )
        is_affected = add_micros("session_end", self.gap) >= col("since")
        reopened = materialize(
            join_group_aggregates(recent, cutoffs, ["user_id"]).where(is_affected)
        )
        cutoffs = cutoffs.union(reopened.select(*self.key))
        cutoffs = materialize(
            cutoffs.groupBy("user_id").agg(F.min("since").alias("since"))
        )
        reads = self._reads.read().where(
            col("micros") >= get_min_time_micros(cutoffs, "since")
        )
        affected_reads = join_group_aggregates(reads, cutoffs, ["user_id"]).where(
            "changed_at >= since"
        )
        tombstones = reopened.select(*self.key, "session_end", lit(0).alias("changes"))
        sessions = union_by_name(
            self._sessions(materialize(affected_reads)), tombstones
        )
        return sessions.withColumn("micros", unix_micros("session_end"))

    def _sessions(self, reads: DataFrame) -> DataFrame:
        by_user = GroupSpec.measured(reads, "user_id")
        order = ["changed_at", "change_id"]
        within_gap = micros_between("previous", "changed_at") <= self.gap
        with_starts = by_user.before(
            reads, order, previous=running_max("changed_at")
        ).withColumn("own_start", when(~within_gap.eqNullSafe(True), col("changed_at")))
        per_entry = (
            by_user.before(with_starts, order, last_start=running_max("own_start"))
            .withColumn("session_start", coalesce("own_start", "last_start"))
            .groupBy("user_id", "session_start", "entry_id")
            .agg(
                F.max("changed_at").alias("last_change"),
                count("*").alias("changes"),
                bool_or("starred").alias("starred"),
            )
        )
        return per_entry.groupBy("user_id", "session_start").agg(
            F.max("last_change").alias("session_end"),
            F.sum("changes").alias("changes"),
            count("*").alias("entry_count"),
            count_if("starred").alias("starred_entries"),
        )


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in HOURLY_COUNTS)
    return counts.groupBy("user_id", "hour_start").agg(*sums)


def run_stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count all available entry changes per user and hour."""
    state_dir = resolve_output_folder(spark, HourlyActivity.name, output_dir)
    job = HourlyActivity(read_table(spark, data_dir, "feeds"), state_dir)
    return job.catch_up(read_stream(spark, data_dir, "entry_changes"))


def run_stream_reading_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group all available read and star events into sessions."""
    state_dir = resolve_output_folder(spark, ReadingSessions.name, output_dir)
    job = ReadingSessions(read_table(spark, data_dir, "feeds"), state_dir)
    return job.catch_up(read_stream(spark, data_dir, "entry_changes"))
