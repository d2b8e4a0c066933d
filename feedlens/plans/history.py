"""Tables maintained in batches from the change logs: current entries and subscription history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from feedlens import defaults
from feedlens.functions.text import has_text
from feedlens.functions.times import timestamp_literal, utc_day
from feedlens.operators.changes import ENTRY_LOG
from feedlens.operators.groups import GroupSpec, running_max, running_min
from feedlens.operators.joins import semi_join
from feedlens.sources.tables import read_tables
from feedlens.storage.scratch import resolve_output_folder
from feedlens.storage.table_set import TableSet

HISTORY_TABLE = "subscription_history"
CHURN_EVENTS = ("added", "dropped", "moved_in", "moved_out")
FEED_VALUE_COLUMNS = ("user_id", "category_id", "title", "feed_url", "site_url")


class EntryStore:
    """A stored copy of the entries table that accepts change batches in any order.

    A merge joins the table with the batch and rewrites it in full, so it suits large batches; use
    `streaming.tables` for small, frequent ones. Deleted IDs are kept as tombstones. Merges are
    idempotent, and readers see the previous state until a merge commits.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.state = TableSet(spark, folder)

    def create(self, entries: DataFrame) -> None:
        """Write the initial snapshot, replacing any previously stored entries."""
        change_metadata = {"change_id": lit(None).cast("long"), "op": lit("insert")}
        self.state.replace(ENTRY_LOG.table, entries.withColumns(change_metadata))
        self.state.commit()

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of inserts, updates and deletes."""
        self.state.reload()
        merged = ENTRY_LOG.merged(
            self.state.read(ENTRY_LOG.table), ENTRY_LOG.winners(changes)
        )
        self.state.replace(ENTRY_LOG.table, merged)
        self.state.commit()

    def read(self) -> DataFrame:
        """Return the committed, non-deleted entries, each with its `last_change_id`, if any."""
        self.state.reload()
        live_entries = (
            self.state.read(ENTRY_LOG.table).where(col("op") != "delete").drop("op")
        )
        return live_entries.withColumnRenamed("change_id", "last_change_id")


def feed_transitions(
    feeds: DataFrame, changes: DataFrame, columns: Sequence[str], by_feed: GroupSpec
) -> DataFrame:
    """Return inserts, deletes and updates to `columns` for the feeds in the change log.

    Rows have feed_id, `step` (a struct of change_id and changed_at, both null for the snapshot row
    in `feeds`), and the structs `before` and `after`, which are null while the feed doesn't exist.
    """
    values = struct(*columns)
    changed_feeds = semi_join(feeds, "id", changes, "feed_id")
    initial_states = changed_feeds.select(
        col("id").alias("feed_id"), values.alias("after")
    )
    change_events = changes.select(
        "feed_id",
        "change_id",
        "changed_at",
        when(col("op") != "delete", values).alias("after"),
    )
    steps = (
        change_events.distinct()
        .unionByName(initial_states, allowMissingColumns=True)
        .select("feed_id", struct("change_id", "changed_at").alias("step"), "after")
    )
    return (
        by_feed.before(steps, ["step"], previous=running_max(struct("step", "after")))
        .select("feed_id", "step", col("previous.after").alias("before"), "after")
        .where("not (before <=> after)")
    )


def subscription_history(feeds: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of subscriptions, with a validity interval for each version.

    No-op changes do not create a version. `valid_from` is null for the snapshot rows in `feeds`,
    and `valid_to` is null for current versions.
    """
    by_feed = GroupSpec.measured(changes, "feed_id")
    transitions = feed_transitions(feeds, changes, FEED_VALUE_COLUMNS, by_feed)
    with_next_step = by_feed.before(
        transitions, [desc("step")], next_step=running_min("step")
    )
    versions = by_feed.numbered(
        with_next_step.dropna(subset="after"), ["step"], "version"
    )
    changed_history = versions.select(
        "feed_id",
        "version",
        "after.*",
        col("step.changed_at").alias("valid_from"),
        col("next_step.changed_at").alias("valid_to"),
    )
    first_versions = feeds.selectExpr(
        "id as feed_id", "1L as version", *FEED_VALUE_COLUMNS
    )
    unchanged_history = first_versions.join(
        changes.select("feed_id").distinct(), "feed_id", "left_anti"
    )
    return changed_history.unionByName(unchanged_history, allowMissingColumns=True)


def subscriptions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each subscription valid at `as_of`, from `subscription_history`.

    Timestamps can disagree with the change order. If versions overlap, the highest is used.
    """
    as_of_ts = timestamp_literal(as_of)
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    has_not_ended = isnull("valid_to") | (col("valid_to") > as_of_ts)
    latest_version = max_by(struct(*history.drop("feed_id").columns), "version").alias(
        "held"
    )
    by_feed = history.where(has_started & has_not_ended).groupBy("feed_id")
    return by_feed.agg(latest_version).select("feed_id", "held.*")


def subscription_churn(feeds: DataFrame, changes: DataFrame) -> DataFrame:
    """Count subscriptions added, dropped, moved in and moved out per feed URL and UTC day.

    No-op changes are ignored, so `net` sums to the change in the URL's subscription count.
    """
    transitions = feed_transitions(
        feeds, changes, ["feed_url"], GroupSpec.measured(changes, "feed_id")
    )

    def build_event(
        side: str, other_side: str, lifecycle_event: str, move_event: str
    ) -> Column:
        event = (
            when(isnull(other_side), lifecycle_event)
            .otherwise(move_event)
            .alias("event")
        )
        return struct(f"{side}.feed_url", event)

    events = array(
        build_event("after", "before", "added", "moved_in"),
        build_event("before", "after", "dropped", "moved_out"),
    )
    return (
        transitions.select(utc_day("step.changed_at").alias("day"), inline(events))
        .where(has_text("feed_url") & isnotnull("day"))
        .groupBy("feed_url", "day")
        .agg(*(count_if(col("event") == event).alias(event) for event in CHURN_EVENTS))
        .withColumn("net", expr("added - dropped + moved_in - moved_out"))
    )


def run_entries_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the entry store, initializing the store if it is empty."""
    entries, changes = read_tables(spark, data_dir, "entries", "entry_changes")
    store = EntryStore(spark, resolve_output_folder(spark, "entries", output_dir))
    if store.state.is_empty:
        store.create(entries)
    store.merge(changes)
    return store.read()


def run_subscription_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the subscription history table and return it."""
    store = TableSet(spark, resolve_output_folder(spark, "history", output_dir))
    history = subscription_history(
        *read_tables(spark, data_dir, "feeds", "feed_changes")
    )
    store.replace(HISTORY_TABLE, history)
    store.commit()
    return store.read(HISTORY_TABLE)


def run_subscriptions_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.HISTORY_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of all subscriptions."""
    history = subscription_history(
        *read_tables(spark, data_dir, "feeds", "feed_changes")
    )
    return subscriptions_as_of(history, as_of)


def run_subscription_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscriptions that each feed URL gained and lost per day."""
    return subscription_churn(*read_tables(spark, data_dir, "feeds", "feed_changes"))
