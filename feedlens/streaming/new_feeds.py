"""Track whether new subscriptions have entries starred in their first days."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from feedlens.functions.times import HOUR, micros_between, add_micros
from feedlens.operators.changes import ENTRY_LOG, FEED_LOG
from feedlens.operators.groups import GroupSpec, running_max, running_min, total
from feedlens.operators.joins import semi_join
from feedlens.sources.tables import read_stream
from feedlens.storage.batch_log import BatchLog, latest
from feedlens.storage.scratch import materialize, resolve_output_folder
from feedlens.streaming.job import (
    StreamStep,
    StreamJob,
    build_append_step,
    get_min_time_micros,
    union_by_name,
)

TRIAL_PERIOD = 48 * HOUR


def with_early_stars(
    additions: DataFrame, stars: DataFrame, trial_micros: int = TRIAL_PERIOD
) -> DataFrame:
    """Add `starred_entries` and `first_star_at` within the trial period to each feed addition.

    `additions` has change_id, feed_id, user_id and added_at; `stars` has feed_id, entry_id and
    starred_at. A feed can be added many times, so a join would pair every addition with every
    star. Instead, a sweep line runs over each feed's events in reverse time order: a star adds 1
    at its own timestamp, and subtracts 1 either one trial period earlier or at the same entry's
    previous star, whichever is later.
    """
    stars = semi_join(stars, "feed_id", additions, "feed_id").distinct()
    by_feed = GroupSpec.measured(
        stars.select("feed_id").union(additions.select("feed_id")), "feed_id"
    )
    by_entry = GroupSpec(("feed_id", "entry_id"), by_feed.sliced)
    with_previous = by_entry.before(
        stars, ["starred_at"], previous=running_max("starred_at")
    )
    start_event = _build_sort_key(col("starred_at"), 1)
    end_event = _build_sort_key(
        greatest("previous", add_micros("starred_at", -trial_micros)), -1
    )
    events = with_previous.select(
        "feed_id", "entry_id", inline(array(start_event, end_event))
    ).unionByName(
        additions.withColumn("time", col("added_at")), allowMissingColumns=True
    )
    running_totals = by_feed.before(
        events,
        [desc("time"), asc_nulls_first("change_id"), "entry_id"],
        starred_entries=total("step"),
        next_star_at=running_min(when(col("step") == 1, col("time"))),
    )
    in_trial = micros_between("added_at", "next_star_at") < trial_micros
    return running_totals.where(isnotnull("change_id")).select(
        *additions.columns,
        "starred_entries",
        when(in_trial, col("next_star_at")).alias("first_star_at"),
    )


def _build_sort_key(event_time: Column, delta: int) -> Column:
    return struct(event_time.alias("time"), lit(delta).alias("step"))


class NewFeedStars(StreamJob):
    """Maintains the result of `with_early_stars` from the feed and entry change logs.

    Stars count even if they arrive before their feed. Events are deduplicated in Spark's state
    store. Each batch then recomputes the additions of the affected feeds, starting one trial period
    before its earliest change. Filtering on `micros` lets Parquet predicate pushdown skip older
    files.
    """

    name = "new_feed_stars"

    def __init__(
        self, spark: SparkSession, state_dir: str, trial_micros: int = TRIAL_PERIOD
    ) -> None:
        super().__init__(spark, state_dir)
        self.trial = trial_micros

    def steps(
        self, feed_changes: DataFrame, entry_changes: DataFrame
    ) -> list[StreamStep]:
        common_cols = (
            "change_id",
            "feed_id",
            "changed_at",
            unix_micros("changed_at").alias("micros"),
        )
        additions = feed_changes.where("op = 'insert'").select(*common_cols, "user_id")
        stars = entry_changes.where("op != 'delete' and starred").select(
            *common_cols, "entry_id"
        )
        events = union_by_name(additions, stars).dropDuplicates(
            ["change_id", "entry_id"]
        )
        recompute_step = build_append_step(
            self._outcomes, self._events.stream(), self._redone
        )
        return [StreamStep(events, self._events.append), recompute_step]

    def result(self) -> DataFrame:
        return latest(self._outcomes.read(), "change_id")

    @cached_property
    def _events(self) -> BatchLog:
        """The log of star and feed addition events. Additions have a null entry_id."""
        id_columns = "change_id long, feed_id long, user_id long, entry_id long"
        return self.empty_log(
            "additions_and_stars", f"{id_columns}, changed_at timestamp, micros long"
        )

    @cached_property
    def _outcomes(self) -> BatchLog:
        addition_columns = (
            "change_id long, feed_id long, user_id long, added_at timestamp"
        )
        star_columns = "starred_entries long, first_star_at timestamp"
        return self.empty_log(self.name, f"{addition_columns}, {star_columns}")

    def _redone(self, batch: DataFrame) -> DataFrame | None:
        min_micros = get_min_time_micros(batch, "changed_at")
        if min_micros is None:
            return None
        recent = self._events.read().where(col("micros") >= min_micros - self.trial)
        events = materialize(semi_join(recent, "feed_id", batch, "feed_id"))
        additions = events.where("entry_id is null").select(
            "change_id", "feed_id", "user_id", col("changed_at").alias("added_at")
        )
        stars = events.where("entry_id is not null").select(
            "feed_id", "entry_id", col("changed_at").alias("starred_at")
        )
        return with_early_stars(additions, stars, self.trial)


def run_stream_new_feed_stars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each new subscription's starred entry count and first star in its first two days."""
    job = NewFeedStars(
        spark, resolve_output_folder(spark, NewFeedStars.name, output_dir)
    )
    return job.catch_up(
        *(read_stream(spark, data_dir, log.name) for log in (FEED_LOG, ENTRY_LOG))
    )
