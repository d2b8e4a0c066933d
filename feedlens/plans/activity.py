"""Activity over time: feed publishing cadence, reading volume and user retention."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    substring_index,
    when,
    year,
)

from feedlens import defaults
from feedlens.functions.times import HOUR, timestamp_literal, micros_between, utc_month
from feedlens.operators.groups import GroupSpec, running_max
from feedlens.operators.joins import join_group_aggregates
from feedlens.plans.lookups import get_timestamped_stars, get_labelled_feeds, with_owner
from feedlens.sources.tables import read_tables

# Publishers often default a missing article date to the Unix epoch (1970).
MIN_VALID_PUBLISH_TIME = datetime(2000, 1, 1, tzinfo=timezone.utc)
DORMANT_AFTER = timedelta(days=90)

# Aggregation level names, indexed by Spark's grouping ID.
ROLLUP_LEVELS = ("month_label", "month", "label", "total")


def feed_cadence(feeds: DataFrame, entries: DataFrame, as_of: datetime) -> DataFrame:
    """Return each feed's entry count, star count, median publish interval and dormancy flag.

    Publish times before `MIN_VALID_PUBLISH_TIME` or after `as_of` are ignored, and the rest are
    deduplicated. A feed is dormant unless it published in the 90 days before `as_of`.
    """
    published_at = col("published_at")
    is_valid_time = published_at.between(
        timestamp_literal(MIN_VALID_PUBLISH_TIME), timestamp_literal(as_of)
    )
    counts = entries.groupBy("feed_id").agg(
        count("*").alias("entry_count"),
        count_if("starred").alias("star_count"),
        F.max(when(is_valid_time, published_at)).alias("last_published_at"),
    )
    publish_times = entries.where(is_valid_time & isnotnull("feed_id")).select(
        "feed_id", published_at
    )
    by_feed = GroupSpec.measured(publish_times, "feed_id")
    gaps = by_feed.before(
        publish_times.distinct(), [published_at], previous=running_max(published_at)
    ).withColumn("hours", micros_between("previous", published_at) / HOUR)
    is_active = col("last_published_at") >= timestamp_literal(as_of - DORMANT_AFTER)
    return (
        feeds.select(col("id").alias("feed_id"))
        .join(counts, "feed_id", "left")
        .fillna(0, ["entry_count", "star_count"])
        .join(by_feed.median(gaps, "hours", "median_gap_hours"), "feed_id", "left")
        .withColumn("dormant", ~is_active.eqNullSafe(True))
    )


def reading_rollup(
    entries: DataFrame, feeds: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count entries, stars and starrers by UTC month and category label, with all subtotals.

    A null month or label forms its own group; `level` distinguishes it from a subtotal.
    Counts are pre-aggregated twice because the cube multiplies its input rows.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("entry_count", "star_count")]
    starrer = when(col("star_count") > 0, col("user_id"))
    month = substring_index(col("first_day").cast("string"), "-", 2)
    per_starrer = (
        entries.groupBy("feed_id", utc_month("changed_at").alias("first_day"))
        .agg(count("*").alias("entry_count"), count_if("starred").alias("star_count"))
        .join(get_labelled_feeds(feeds, categories), "feed_id", "left")
        .groupBy(month.alias("month"), "label", starrer.alias("starrer"))
        .agg(*count_aggs)
    )
    level = get(lit(list(ROLLUP_LEVELS)), grouping_id().cast("int"))
    return (
        per_starrer.cube("month", "label")
        .agg(
            level.alias("level"),
            *count_aggs,
            count_distinct("starrer").alias("starrers"),
        )
        .select("level", "month", "label", "entry_count", "star_count", "starrers")
    )


def reader_retention(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the UTC month of their first star.

    `cohort` is the first day of that month. Users may skip months and return; a month in which
    no cohort member starred has no row.
    """
    star_months = get_timestamped_stars(entries).select(
        "feed_id", utc_month("changed_at").alias("month")
    )
    active_months = with_owner(star_months, feeds).select("user_id", "month").distinct()
    cohorts = active_months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_users"))
    year_diff, month_diff = (
        date_part("month") - date_part("cohort") for date_part in (year, F.month)
    )
    active_counts = (
        active_months.join(cohorts, "user_id")
        .groupBy(
            "cohort", (12 * year_diff + month_diff).cast("long").alias("months_later")
        )
        .agg(count("*").alias("active_users"))
    )
    retention = col("active_users") / col("cohort_users")
    return join_group_aggregates(active_counts, cohort_sizes, ["cohort"]).withColumn(
        "retention", retention
    )


def run_feed_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.READING_AS_OF
) -> DataFrame:
    """Report how often each feed publishes and which feeds are dormant."""
    return feed_cadence(*read_tables(spark, data_dir, "feeds", "entries"), as_of)


def run_reading_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and stars by month and category."""
    return reading_rollup(
        *read_tables(spark, data_dir, "entries", "feeds", "categories")
    )


def run_reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users keep starring after their first star."""
    return reader_retention(*read_tables(spark, data_dir, "entries", "feeds"))
