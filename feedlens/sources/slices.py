"""Salted, co-bucketed star and feed tables that reports can join without a shuffle.

Bucketing by feed alone would send all stars of the most skewed feed to one task, and adaptive query
execution can't split a bucket. Instead, each feed's stars are salted into as many slices as needed,
the feed row is replicated for each slice, and both tables are bucketed by feed and slice.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feedlens.operators.groups import max_group_rows
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.tasks import choose_task_count
from feedlens.sources.tables import SLICE_KEY, FeedSlices, ReaderTables
from feedlens.storage.buckets import BucketSpec
from feedlens.storage.scratch import materialize_with_metrics, scratch_scope
from feedlens.storage.table_set import TableSet

SLICED_STARS = "sliced_stars"
SLICED_FEEDS = "sliced_feeds"
SLICED_FROM = "sliced_from"
SLICE_SOURCE_TABLES = ("users", "categories", "feeds", "entries", "feed_icons")

# Approximate maximum number of stars per bucket, as a multiple of `max_group_rows`.
GROUPS_PER_BUCKET = 5
# Each bucket fits many full slices, so that a few hashing to the same bucket don't cause skew.
SLICES_PER_BUCKET = 64


def write_slices(table_set: TableSet) -> None:
    """Write the sliced star and feed tables to a staged or extracted table set, without committing.

    Stars with a null or dangling feed_id are sliced like all others.
    """
    tables = ReaderTables.by_name(table_set.read)
    spark = table_set.spark
    stars = tables.entries.where("starred")
    with scratch_scope():
        star_counts, metrics = materialize_with_metrics(
            stars.groupBy("feed_id").count(), stars=coalesce(F.sum("count"), lit(0))
        )
        num_buckets = choose_task_count(
            spark, metrics["stars"] / (GROUPS_PER_BUCKET * max_group_rows(spark))
        )
        rows_per_slice = max(metrics["stars"] / (SLICES_PER_BUCKET * num_buckets), 1)
        slice_counts = star_counts.select(
            "feed_id", ceil(col("count") / rows_per_slice).alias("slices")
        )
        stars_with_slice_count = join_group_aggregates(
            stars, slice_counts.where("slices > 1"), ["feed_id"], "left"
        )
        salt = pmod(xxhash64("id"), coalesce("slices", lit(1)))
        exploded_salts = explode(sequence(lit(0), col("slices") - 1))
        feeds = tables.with_owner_and_category(
            tables.linked_feeds().join(slice_counts, "feed_id")
        )
        sliced_tables = {
            SLICED_STARS: stars_with_slice_count.withColumn("slice", salt).drop(
                "slices"
            ),
            SLICED_FEEDS: feeds.withColumn("slice", exploded_salts).drop("slices"),
        }
        table_set.replace_all(sliced_tables, BucketSpec(num_buckets, SLICE_KEY))
    table_set.notes[SLICED_FROM] = table_set.versions(*SLICE_SOURCE_TABLES)


def read_current_slices(table_set: TableSet) -> FeedSlices | None:
    """Read the sliced tables, or return None if they are missing or a source table was replaced."""
    if table_set.notes.get(SLICED_FROM) != table_set.versions(*SLICE_SOURCE_TABLES):
        return None
    return FeedSlices(table_set.read(SLICED_STARS), table_set.read(SLICED_FEEDS))
