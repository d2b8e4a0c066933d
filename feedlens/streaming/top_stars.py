"""Maintain each user's newest starred entries across unstars, deletes and feed updates.

A user's top N is a subset of the top N of each of their feeds, so `BufferedTopN` is applied at two
levels: first per feed, then per user over the per-feed lists. A change updates one buffer at each
level, regardless of how many stars the user has. Renaming, reassigning or deleting a feed
propagates only that feed's list. A deleted feed's list is assigned to the null user.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from feedlens.operators.changes import ENTRY_LOG, FEED_LOG
from feedlens.operators.joins import null_safe_semi_join
from feedlens.operators.reserves import BufferedTopN
from feedlens.plans import reader
from feedlens.sources.schemas import SCHEMAS
from feedlens.storage.batch_log import BatchLog, latest
from feedlens.storage.scratch import materialize
from feedlens.streaming.job import (
    StreamStep,
    build_append_step,
    build_state_lookup_step,
    union_by_name,
)
from feedlens.streaming.tables import ReaderJob

RESERVE_LISTS = 2
ENTRY_COLUMNS = SCHEMAS["entries"].names
FEED_COLUMNS = SCHEMAS["feeds"].names


class LiveUserTopStars(ReaderJob):
    """Maintains `user_top_stars` in four steps: by entry, feed, user, then name/icon enrichment."""

    name = "user_top_stars"
    logs = (FEED_LOG, ENTRY_LOG)

    def steps(
        self, feed_changes: DataFrame, entry_changes: DataFrame
    ) -> list[StreamStep]:
        star_log, entry_step = self.star_moves(entry_changes, ENTRY_COLUMNS)
        feed_log = self.log("feed_reserves", lambda: self._first_feeds(star_log))
        user_log = self.log("user_reserves", lambda: self._no_users(feed_log))

        row = when(col("op") != "delete", struct(*FEED_COLUMNS)).alias("row")
        feed_updates = feed_changes.withColumn("id", col("feed_id"))
        feed_updates = feed_updates.select(
            "feed_id", struct("change_id", row).alias("feed")
        )
        incoming = union_by_name(_to_feed_deltas(star_log.stream()), feed_updates)
        state = feed_log.stream().drop("moves")
        update_fn = partial(self._advance_feeds, star_log)
        feed_step = build_state_lookup_step(
            feed_log,
            incoming,
            incoming.select("feed_id"),
            state,
            update_fn,
            fed_back=True,
        )

        deltas = _with_version(feed_log.stream().select("batch", inline("moves")))
        state = user_log.stream()
        update_fn = partial(self._advance_users, feed_log)
        user_step = build_state_lookup_step(
            user_log, deltas, deltas.select("user_id"), state, update_fn, fed_back=True
        )
        return [
            entry_step,
            feed_step,
            user_step,
            build_append_step(self._lists, user_log.stream(), self._described),
        ]

    def result(self) -> DataFrame:
        return latest(self._lists.read(), "user_id").dropna(subset="starred_order")

    @cached_property
    def _lists(self) -> BatchLog:
        """Output log. Each batch writes a blank marker row and the full list per affected user."""
        without_entries = replace(self.base, entries=self.base.entries.limit(0))
        return self.log(self.name, lambda: reader.user_top_stars(without_entries))

    def _reserves(self, group_key: str) -> BufferedTopN:
        return BufferedTopN(
            group_key, self.limits.user_stars, RESERVE_LISTS * self.limits.user_stars
        )

    def _first_feeds(self, stars: BatchLog) -> DataFrame:
        """Build the initial feed state with no stars, as initial stars arrive as regular deltas."""
        feed = struct(
            expr("bigint(null) change_id"), struct(*FEED_COLUMNS).alias("row")
        )
        feeds = self.base.feeds.select(col("id").alias("feed_id"), feed.alias("feed"))
        empty_buffers = self._reserves("feed_id").of(
            _to_feed_deltas(stars.read().limit(0))
        )
        top_items = self._with_feed("items", "feed")
        return union_by_name(feeds, empty_buffers).withColumn(
            "moves", _to_user_deltas(top_items, top_items)
        )

    def _no_users(self, feeds: BatchLog) -> DataFrame:
        return self._reserves("user_id").of(self._offered(feeds.read().limit(0)))

    def _advance_feeds(
        self, stars: BatchLog, incoming: DataFrame, known: DataFrame
    ) -> DataFrame:
        deltas = incoming.where("feed is null").drop("feed")

        def load_feed_stars(feeds: DataFrame) -> DataFrame:
            history = null_safe_semi_join(_to_feed_deltas(_up_to(stars, deltas)), feeds)
            return history.groupBy("feed_id", "id").agg(
                max_by("item", "version").alias("item")
            )

        buffer = struct("items", "floor")
        updated_buffers = self._reserves("feed_id").updated(
            known, deltas, load_feed_stars
        )
        merged = union_by_name(
            known.select("feed_id", col("feed").alias("old_feed"), buffer.alias("old")),
            updated_buffers.select("feed_id", buffer.alias("new")),
            incoming.select("feed_id", "feed").dropna(subset="feed"),
        )
        by_feed = merged.groupBy("feed_id").agg(
            *(F.max(c).alias(c) for c in merged.columns[1:])
        )
        current_cols = {
            "feed": greatest("old_feed", "feed"),
            "new": coalesce("new", "old"),
        }
        changed = by_feed.withColumns(current_cols).where(
            "not (feed <=> old_feed and new <=> old)"
        )
        top_lists = self._with_feed("old.items", "old_feed"), self._with_feed(
            "new.items", "feed"
        )
        return changed.select(
            "feed_id", "feed", "new.*", _to_user_deltas(*top_lists).alias("moves")
        )

    def _advance_users(
        self, feeds: BatchLog, moves: DataFrame, known: DataFrame
    ) -> DataFrame:
        def load_user_candidates(users: DataFrame) -> DataFrame:
            history = _up_to(feeds, moves)
            ever_owned = null_safe_semi_join(
                history.select("feed_id", "feed.row.user_id"), users
            ).drop("user_id")
            return null_safe_semi_join(
                self._offered(
                    latest(null_safe_semi_join(history, ever_owned), "feed_id")
                ),
                users,
            )

        return self._reserves("user_id").updated(known, moves, load_user_candidates)

    def _offered(self, feeds: DataFrame) -> DataFrame:
        item = explode(self._with_feed("items", "feed")).alias("item")
        return feeds.select("feed.row.user_id", item)

    def _with_feed(self, items_col: str, feed: str) -> Column:
        """Return a feed's top-N items, each with the feed's row added as a nested field."""
        top_items = coalesce(self._reserves("feed_id").listed(items_col), array())
        return transform(
            top_items, lambda item: item.withField("feed", col(feed)["row"])
        )

    def _described(self, user_buffers: DataFrame) -> DataFrame:
        item = explode(self._reserves("user_id").listed()).alias("item")
        items = materialize(
            latest(user_buffers, "user_id").select(item).select("item.*")
        )
        feeds = items.dropna(subset="feed").select("feed.*").distinct()
        related_tables = self.base.around_feeds(feeds).with_linked_icons()
        batch_tables = replace(related_tables, entries=items.select(*ENTRY_COLUMNS))
        top_stars = reader.user_top_stars(
            batch_tables, self.limits.user_stars, self.default_icon
        )
        return union_by_name(top_stars, user_buffers.select("user_id").distinct())


def _to_feed_deltas(star_changes: DataFrame) -> DataFrame:
    """Split each star change into a delete from its old feed and an insert into its current one."""
    published_at = col("star.published_at")
    rank = struct(published_at.isNull().alias("undated"), published_at, "id").alias(
        "rank"
    )
    deletes = star_changes.where("was is not null").select("was.feed_id", "id", "batch")
    inserts = star_changes.where("star is not null").select(
        "star.feed_id", "id", "batch", struct(rank, "star.*").alias("item")
    )
    return _with_version(union_by_name(deletes, inserts))


def _to_user_deltas(before: Column, after: Column) -> Column:
    """Diff two versions of a feed's list into deltas for its previous and current owner."""

    def build_deltas(items: Column, is_insert: bool) -> Column:
        def to_delta(item: Column) -> Column:
            user_id = item["feed"]["user_id"]
            payload = when(lit(is_insert), item)
            return struct(
                user_id.alias("user_id"), item["id"].alias("id"), payload.alias("item")
            )

        return transform(items, to_delta)

    removed = array_except(before, after)
    added = array_except(after, before)
    return concat(
        build_deltas(removed, is_insert=False), build_deltas(added, is_insert=True)
    )


def _with_version(moves: DataFrame) -> DataFrame:
    """Add a `version` that orders deltas by batch, with deletes before inserts within a batch."""
    version = struct("batch", isnotnull("item").alias("arrives"))
    return moves.withColumn("version", version).drop("batch")


def _up_to(log: BatchLog, moves: DataFrame) -> DataFrame:
    """Read `log` up to and including the latest batch in `moves`."""
    (max_batch,) = moves.agg(F.max("version.batch")).first()
    return log.read().where(col("batch") <= max_batch)


def run_stream_user_top_stars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed and entry change logs and return each user's newest starred entries."""
    return LiveUserTopStars.caught_up(spark, data_dir, output_dir)
