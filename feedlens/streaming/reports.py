"""The site's reports, updated incrementally from the change logs.

Each batch recomputes only the affected feeds or users and appends their updated rows.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, nvl2, struct, when

from feedlens.operators.changes import ENTRY_LOG, FEED_LOG
from feedlens.operators.ranking import top_n
from feedlens.plans import reader
from feedlens.storage.batch_log import BatchLog, exclude_initial_batch, latest
from feedlens.storage.files import join_path
from feedlens.storage.table_set import TableSet
from feedlens.streaming.job import (
    StreamStep,
    build_append_step,
    build_replace_step,
    union_by_name,
)
from feedlens.streaming.tables import LiveStars, ReaderJob
from feedlens.streaming.top_lists import StoredTopList


class LiveFeedCatalog(ReaderJob):
    """Incrementally maintains `feed_catalog` and the `recent_feeds` top-N list."""

    name = "feed_catalog"
    logs = (FEED_LOG,)

    @cached_property
    def recent_feeds(self) -> StoredTopList:
        """The top-N list of the catalog's most recent feeds."""
        tables = TableSet(self.spark, join_path(self.state_dir, "recent_feeds"))
        order = reader.recent_feed_order()
        limit = self.limits.new_feeds
        return StoredTopList(tables, order, limit, lambda: self._newest(self.result()))

    def steps(self, changes: DataFrame) -> list[StreamStep]:
        catalog_updates = exclude_initial_batch(self._catalog.stream())
        return [
            build_append_step(
                self._catalog, FEED_LOG.winners(changes), self._described
            ),
            build_replace_step(
                self.recent_feeds.tables, catalog_updates, self._update_recent_feeds
            ),
        ]

    def result(self) -> DataFrame:
        return self._catalog.current("feed_id").where("subscribed").drop("subscribed")

    @cached_property
    def _catalog(self) -> BatchLog:
        def build_initial_catalog() -> DataFrame:
            catalog = reader.catalog_rows(self.base, self.default_icon)
            return catalog.withColumn("subscribed", lit(True))

        return self.log(self.name, build_initial_catalog)

    def _described(self, latest_changes: DataFrame) -> DataFrame:
        affected_tables = self.base.around_feeds(
            FEED_LOG.surviving(latest_changes)
        ).with_linked_icons()
        statuses = latest_changes.selectExpr(
            "id as feed_id", "op != 'delete' as subscribed"
        )
        return statuses.join(
            reader.catalog_rows(affected_tables, self.default_icon), "feed_id", "left"
        )

    def _update_recent_feeds(self, catalog_updates: DataFrame) -> None:
        subscribed = (
            latest(catalog_updates, "feed_id").where("subscribed").drop("subscribed")
        )
        self.recent_feeds.update(
            self._newest(subscribed), catalog_updates.select("feed_id").distinct()
        )

    def _newest(self, catalog: DataFrame) -> DataFrame:
        ranked = top_n(catalog, reader.recent_feed_order(), self.limits.new_feeds)
        return ranked.select("position", *catalog.columns)


class LiveRecentStars(LiveStars):
    """Incrementally maintains `recent_stars`.

    When a listed star is removed, the next most recent one takes its place, regardless of age.
    """

    name = "recent_stars"

    def steps(self, changes: DataFrame) -> list[StreamStep]:
        top_list_step = build_replace_step(
            self._list.tables, self.winners.stream(), self._update
        )
        return [*super().steps(changes), top_list_step]

    def result(self) -> DataFrame:
        return self._list.read()

    @cached_property
    def _list(self) -> StoredTopList:
        tables = TableSet(self.spark, join_path(self.state_dir, self.name))
        order = reader.recent_star_order("entry_changed_at")
        limit = self.limits.new_stars
        return StoredTopList(tables, order, limit, lambda: self._newest(self.table()))

    def _update(self, latest_changes: DataFrame) -> None:
        candidates = self._newest(ENTRY_LOG.surviving(latest(latest_changes, "id")))
        self._list.update(
            candidates, latest_changes.selectExpr("id as entry_id").distinct()
        )

    def _newest(self, entries: DataFrame) -> DataFrame:
        tables = replace(self.base, entries=entries)
        return reader.recent_stars(tables, self.limits.new_stars, self.default_icon)


class LiveUserSummary(ReaderJob):
    """Incrementally maintains `user_summary` by propagating deltas from entries to feeds to owners.

    Stars are counted per feed whether or not the feed exists, so they can arrive before it is
    created and remain after it is deleted.
    """

    name = "user_summary"
    logs = (FEED_LOG, ENTRY_LOG)

    def steps(
        self, feed_changes: DataFrame, entry_changes: DataFrame
    ) -> list[StreamStep]:
        star_log, entry_step = self.star_moves(entry_changes, ["feed_id"])
        totals_log = self.log("feed_totals", self._first_totals)
        totals = _get_changed_feed_totals(
            feed_changes, star_log.stream(), totals_log.stream()
        )
        counts = _compute_user_counts(
            self.log("accounts", self._accounts).stream(), totals_log.stream()
        )
        feed_step = StreamStep(totals, totals_log.append, fed_back=True)
        user_step = StreamStep(counts, self._log.append)
        return [entry_step, feed_step, user_step]

    def result(self) -> DataFrame:
        return latest(self._log.read(), "user_id").where("feeds_count > 0")

    @cached_property
    def _log(self) -> BatchLog:
        count_columns = "feeds_count long, starred_count long, category_count long"
        return self.empty_log(
            self.name, f"user_id long, user_name string, {count_columns}"
        )

    def _first_totals(self) -> DataFrame:
        return self.base.feeds.selectExpr(
            "id as feed_id",
            "null::struct<user_id long, stars long> as was",
            "struct(user_id, 0L as stars) as now",
        )

    def _accounts(self) -> DataFrame:
        category_counts = self.base.categories.groupBy(
            col("user_id").alias("id")
        ).count()
        return self.base.users.join(category_counts, "id", "left").selectExpr(
            "id as user_id",
            "username as user_name",
            "coalesce(count, 0) as category_count",
        )


def _get_changed_feed_totals(
    changes: DataFrame, star_changes: DataFrame, emitted_totals: DataFrame
) -> DataFrame:
    """Return feeds whose owner or star count (`now`) differs from the last emitted value (`was`)."""
    owner = when(col("op") != "delete", col("user_id")).alias("user_id")
    updates = union_by_name(
        changes.select("feed_id", struct("change_id", owner).alias("edit")),
        star_changes.where("star is not null").selectExpr(
            "star.feed_id", "1L as stars"
        ),
        star_changes.where("was is not null").selectExpr("was.feed_id", "-1L as stars"),
        emitted_totals.select("feed_id", "batch", "now"),
    )
    totals = updates.groupBy("feed_id").agg(
        F.max("edit").alias("edit"),
        coalesce(F.sum("stars"), lit(0)).alias("stars"),
        max_by("now", "batch").alias("was"),
    )
    current = struct(
        nvl2("edit", "edit.user_id", "was.user_id").alias("user_id"), "stars"
    )
    return totals.select("feed_id", "was", current.alias("now")).where(
        "not was <=> now"
    )


def _compute_user_counts(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    deltas = union_by_name(
        accounts.drop("batch"),
        totals.selectExpr(
            "now.user_id", "1L as feeds_count", "now.stars as starred_count"
        ),
        totals.selectExpr(
            "was.user_id", "-1L as feeds_count", "-was.stars as starred_count"
        ),
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("feeds_count", "starred_count", "category_count")
    )
    by_user = deltas.dropna(subset="user_id").groupBy("user_id")
    user_counts = by_user.agg(F.max("user_name").alias("user_name"), *sums)
    return user_counts.dropna(subset=["feeds_count", "category_count"])


def run_stream_feed_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored subscription catalog from the feed changes and return it."""
    return LiveFeedCatalog.caught_up(spark, data_dir, output_dir)


def run_stream_recent_stars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored list of recent stars from the entry changes and return it."""
    return LiveRecentStars.caught_up(spark, data_dir, output_dir)


def run_stream_user_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored per-user counts from both change logs and return them."""
    return LiveUserSummary.caught_up(spark, data_dir, output_dir)
