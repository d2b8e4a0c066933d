"""Derive star and unstar events from entry changes that may arrive out of order.

Each change is logged with `was_starred`, the entry's state immediately before it. A late change
therefore needs only its successor: it inherits the successor's `was_starred`, and the successor's
value is recomputed.

The state store holds each entry's most recent changes, which include the successor of nearly every
late change. Older changes fall back to a log scan starting at their own change_id. Neither the size
of a state row nor the output of a batch grows with an entry's history.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    inline,
    min_by,
    sort_array,
    struct,
    when,
)

from feedlens.operators.groups import GroupSpec, running_max
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.ranking import top_n_per_group
from feedlens.operators.tasks import create_local_df
from feedlens.sources.tables import read_stream, read_table
from feedlens.storage.batch_log import BatchLog, exclude_initial_batch, latest
from feedlens.storage.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from feedlens.streaming.job import (
    StreamStep,
    StreamJob,
    build_state_lookup_step,
    union_by_name,
)

MAX_RECENT_CHANGES = 32

CHANGE_COLUMNS = ("change_id", "changed_at", "kind", "was_starred")
CHANGE_SCHEMA = "change_id long, changed_at timestamp, kind string, was_starred boolean"
STATE_TYPE = (
    f"struct<recent array<struct<{CHANGE_SCHEMA}>>, was_starred boolean, floor long>"
)


class StarEvents(StreamJob):
    """Logs star state transitions: 'star', 'unstar', or 'removed' if the entry was deleted."""

    name = "star_events"

    def __init__(self, entries: DataFrame, state_dir: str) -> None:
        super().__init__(entries.sparkSession, state_dir)
        self._entries = entries

    def steps(self, changes: DataFrame) -> list[StreamStep]:
        kind = when(F.col("op") == "delete", "removed").when(F.col("starred"), "star")
        kind = kind.otherwise("unstar").alias("kind")
        incoming = changes.select("entry_id", "change_id", "changed_at", kind)
        state = (
            self._log.stream()
            .select("entry_id", "batch", "memory")
            .dropna(subset="memory")
        )
        keys = incoming.select("entry_id")
        return [
            build_state_lookup_step(
                self._log, incoming, keys, state, self._advanced, fed_back=True
            )
        ]

    def result(self) -> DataFrame:
        events = latest(self._logged_changes(), "change_id").dropna(subset="event")
        return events.select("change_id", "entry_id", "event", "changed_at")

    @cached_property
    def _log(self) -> BatchLog:
        """Log whose rows hold either a change and its `event`, if any, or an entry's state.

        The state column, `memory`, holds the `recent` changes, whether the entry `was_starred`
        before them and, if older changes were evicted, the lowest retained change_id as `floor`.
        """

        def build_initial_state() -> DataFrame:
            state = expr(f"cast(struct(array(), true, null) as {STATE_TYPE}) as memory")
            stars = self._entries.where("starred").select(
                F.col("id").alias("entry_id"), state
            )
            empty_changes = create_local_df(
                self.spark, [], f"{CHANGE_SCHEMA}, event string"
            )
            return union_by_name(stars, empty_changes)

        return self.log("changes", build_initial_state)

    def _logged_changes(self) -> DataFrame:
        return (
            exclude_initial_batch(self._log.read())
            .dropna(subset="change_id")
            .drop("memory")
        )

    def _advanced(self, incoming: DataFrame, state: DataFrame) -> DataFrame:
        """Return the new changes, their revised successors, and the updated entry states."""
        merged = materialize(
            union_by_name(incoming, self._context(incoming, state))
            .groupBy("entry_id", "change_id")
            .agg(*(F.max(name).alias(name) for name in CHANGE_COLUMNS[1:]))
        )
        state_after = struct(
            "change_id", expr("coalesce(kind = 'star', was_starred) as starred")
        )
        by_entry = GroupSpec.measured(merged, "entry_id")
        was_starred = F.col("previous.starred").eqNullSafe(True)
        is_revised = ~was_starred.eqNullSafe(F.col("was_starred"))
        recomputed = materialize(
            by_entry.before(merged, ["change_id"], previous=running_max(state_after))
            .dropna(subset="change_id")
            .withColumns({"is_revised": is_revised, "was_starred": was_starred})
            .drop("previous")
        )
        event = expr("if(was_starred != (kind = 'star'), kind, null) as event")
        revised = recomputed.where("is_revised").select(
            "entry_id", *CHANGE_COLUMNS, event
        )
        return union_by_name(revised, _build_entry_states(recomputed))

    def _context(self, incoming: DataFrame, state: DataFrame) -> DataFrame:
        """Return each incoming entry's history, back to at least its earliest incoming change.

        An extra row per entry, with a null change_id, holds `was_starred` before that history.
        """
        min_change_ids = incoming.groupBy("entry_id").agg(
            F.min("change_id").alias("since")
        )
        is_too_late = (F.col("since") < F.col("floor")).eqNullSafe(True)
        affected, metrics = materialize_with_metrics(
            min_change_ids.join(state, "entry_id").select(
                "entry_id", "since", "memory.*"
            ),
            since=F.min(when(is_too_late, F.col("since"))),
        )
        state_hits = affected.where(~is_too_late)
        parts = [
            state_hits.select("entry_id", col)
            for col in (inline("recent"), "was_starred")
        ]
        if metrics["since"] is not None:
            history = self._searched(affected.where(is_too_late), metrics["since"])
            initially_starred = min_by("was_starred", "change_id").alias("was_starred")
            parts += [history, history.groupBy("entry_id").agg(initially_starred)]
        return union_by_name(*parts)

    def _searched(self, entries: DataFrame, min_change_id: int) -> DataFrame:
        """Scan the log for each entry's changes from its `since` onward, skipping older files."""
        logged = self._logged_changes().where(F.col("change_id") >= min_change_id)
        matched = join_group_aggregates(
            logged, entries.select("entry_id", "since"), ["entry_id"]
        )
        latest_versions = latest(matched.where("change_id >= since"), "change_id")
        return materialize(latest_versions.select("entry_id", *CHANGE_COLUMNS))


def _build_entry_states(changes: DataFrame) -> DataFrame:
    recent = top_n_per_group(
        changes, ["entry_id"], [desc("change_id")], MAX_RECENT_CHANGES, "age"
    )
    state = struct(
        sort_array(collect_list(struct(*CHANGE_COLUMNS))).alias("recent"),
        min_by("was_starred", "change_id").alias("was_starred"),
        when(count("*") == MAX_RECENT_CHANGES, F.min("change_id")).alias("floor"),
    )
    return recent.groupBy("entry_id").agg(state.alias("memory"))


def run_stream_star_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available entry changes and return the resulting star events."""
    state_dir = resolve_output_folder(spark, StarEvents.name, output_dir)
    job = StarEvents(read_table(spark, data_dir, "entries"), state_dir)
    return job.catch_up(read_stream(spark, data_dir, "entry_changes"))
