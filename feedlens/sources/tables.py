"""Read source tables, each stored in a data directory as a `<name>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedlens.operators.joins import PushdownLookup
from feedlens.settings import require_non_empty
from feedlens.sources.schemas import READER_PRIMARY_KEYS, SCHEMAS
from feedlens.storage.batch_log import NO_MAX_FILE_AGE_OPTIONS
from feedlens.storage.files import join_path, is_file, is_folder
from feedlens.storage.scratch import materialize, qualify_location

SLICE_KEY = ["feed_id", "slice"]


class SourceError(ValueError):
    """Raised when a source has a missing or invalid table, column, type or primary key."""


def table_location(data_dir: str, name: str) -> str:
    """Return the path of table `name` in the data directory."""
    require_non_empty(data_dir=data_dir)
    return join_path(str(data_dir), f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether table `name` exists in the data directory."""
    location = qualify_location(spark, table_location(data_dir, name))
    return is_file(location) or is_folder(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Files are listed once, at call time, so all derived DataFrames see the same snapshot.
    """
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SourceError(f"table {name} is missing from {data_dir}") from error


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**NO_MAX_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = qualify_location(spark, table_location(data_dir, name))
    if is_file(location):
        # A file stream requires a directory or a glob, so match a single file with a glob.
        location = table_location(qualify_location(spark, data_dir), f"{{{name}}}")
    return reader.parquet(location)


class FeedSlices(NamedTuple):
    """Starred entries and their feeds (with icon_id, owner and category), keyed by SLICE_KEY."""

    stars: DataFrame
    feeds: DataFrame


@dataclass(frozen=True)
class ReaderTables:
    """The six tables of a feed reader's database.

    Staged tables also carry `slices`. Copies made with `replace` reset it to None, since their
    rows may differ.
    """

    users: DataFrame
    categories: DataFrame
    feeds: DataFrame
    entries: DataFrame
    feed_icons: DataFrame
    icons: DataFrame
    slices: FeedSlices | None = field(default=None, init=False)

    @classmethod
    def by_name(cls, loader: Callable[[str], DataFrame]) -> ReaderTables:
        """Load each table by calling `loader` with its name."""
        return cls(**{name: loader(name) for name in READER_PRIMARY_KEYS})

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> ReaderTables:
        """Load the tables from a data directory."""
        return cls.by_name(lambda name: read_table(spark, data_dir, name))

    def with_slices(self, slices: FeedSlices | None) -> ReaderTables:
        """Return a copy with `slices` attached. They must be derived from the same rows."""
        tables = replace(self)
        object.__setattr__(tables, "slices", slices)
        return tables

    def with_stored_stars(self) -> ReaderTables:
        """Return a copy with only the starred entries, materialized for cheap repeated reads."""
        if self.slices:
            return replace(self, entries=self.slices.stars.drop("slice")).with_slices(
                self.slices
            )
        return replace(self, entries=materialize(self.entries.where("starred")))

    def linked_feeds(self) -> DataFrame:
        """Left join feeds to icon links, renaming `id` to `feed_id` and `title` to `feed_title`."""
        feeds = self.feeds.withColumnsRenamed({"id": "feed_id", "title": "feed_title"})
        return feeds.join(self.feed_icons, "feed_id", "left")

    def with_owner_and_category(self, df: DataFrame) -> DataFrame:
        """Add account and category columns by left joining on user_id and category_id."""
        users = self.users.selectExpr("id as account_id", "username as user_name")
        categories = self.categories.selectExpr(
            "id as feed_category_id", "title as feed_category"
        )
        with_owner = df.join(users, expr("user_id = account_id"), "left")
        return with_owner.join(
            categories, expr("category_id = feed_category_id"), "left"
        )

    def around_feeds(self, feeds: DataFrame) -> ReaderTables:
        """Return a copy with the given feeds and only their users, categories and icon links."""
        feed_lookup = PushdownLookup(feeds, "id", "user_id", "category_id")
        return replace(
            self,
            feeds=feeds,
            users=feed_lookup.follow("user_id", self.users),
            categories=feed_lookup.follow("category_id", self.categories),
            feed_icons=feed_lookup.follow("id", self.feed_icons, "feed_id"),
        )

    def with_linked_icons(self) -> ReaderTables:
        """Return a copy with only the icons referenced by `feed_icons`."""
        return replace(
            self,
            icons=PushdownLookup(self.feed_icons, "icon_id").follow(
                "icon_id", self.icons
            ),
        )
