"""Approximate reports that accept a small, known error in exchange for bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from feedlens.functions.text import extract_host
from feedlens.functions.times import micros_between, utc_day, micros_to_seconds
from feedlens.plans.lookups import (
    get_timestamped_stars,
    get_feed_addresses,
    get_labelled_feeds,
    with_owner,
)
from feedlens.sources.tables import read_tables
from feedlens.storage.scratch import materialize, resolve_output_folder
from feedlens.storage.table_set import TableSet

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error near 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000

DAILY_STARRERS = "daily_starrers"
WINDOW_DAYS = (1, 7, 30)
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def site_reach(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count entries and estimate distinct articles, receivers and starrers per web host.

    Entries are pre-aggregated map-side by host and feed, so article URLs are never shuffled and
    a high-volume feed is joined to its owner only once per host.
    """
    host_feed_stats = entries.groupBy(extract_host("url").alias("host"), "feed_id").agg(
        count("*").alias("entries"),
        bool_or("starred").alias("starred"),
        hll_sketch_agg("url", SKETCH_BITS).alias("urls"),
    )
    return (
        with_owner(host_feed_stats.dropna(subset="host"), feeds, "left")
        .groupBy("host")
        .agg(
            F.sum("entries").alias("entry_count"),
            hll_sketch_estimate(hll_union_agg("urls")).alias("articles"),
            _approx_count_distinct(col("user_id")).alias("receivers"),
            _approx_count_distinct(when(col("starred"), col("user_id"))).alias(
                "starrers"
            ),
        )
    )


def daily_starrers(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each UTC day's star count and a mergeable HyperLogLog sketch of its starrers."""
    return (
        with_owner(get_timestamped_stars(entries), feeds)
        .groupBy(utc_day("changed_at").alias("day"))
        .agg(
            count("*").alias("stars"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def active_starrers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct starrers over trailing 1-, 7- and 30-day windows for each input day."""
    age = col("age")
    exploded = daily_sketches.withColumn(
        "age", explode(lit(list(range(max(WINDOW_DAYS)))))
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(age < window_days, col("sketch")))
        ).alias(f"users_{window_days}d")
        for window_days in WINDOW_DAYS
    )
    return (
        exploded.groupBy(date_add("day", age).alias("day"))
        .agg(F.sum(when(age == 0, col("stars"))).alias("stars"), *estimates)
        .dropna(subset="stars")
    )


def star_delay(
    entries: DataFrame, feeds: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimate quantiles of the delay from publication to star for each category label."""
    delays = entries.where("starred and changed_at >= published_at").select(
        "feed_id",
        micros_to_seconds(micros_between("published_at", "changed_at")).alias("delay"),
    )
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        delays.join(get_labelled_feeds(feeds, categories), "feed_id", "left")
        .groupBy("label")
        .agg(
            count("*").alias("stars"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def busiest_feeds(
    entries: DataFrame, feeds: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return feed URLs that account for at least 1 / `share_denominator` of all entries.

    Entries are pre-aggregated map-side by feed, after which exact sums cost no more than
    estimates would.
    """
    per_feed = (
        entries.groupBy("feed_id").count().join(get_feed_addresses(feeds), "feed_id")
    )
    counts = materialize(
        per_feed.groupBy("feed_url").agg(F.sum("count").alias("entry_count"))
    )
    total = counts.agg(F.sum("entry_count")).scalar()
    return counts.where(col("entry_count") * share_denominator >= total).withColumn(
        "total_entries", total
    )


def _approx_count_distinct(column: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))


def run_approx_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles and receiving users per web host."""
    return site_reach(*read_tables(spark, data_dir, "entries", "feeds"))


def run_approx_active_starrers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per day, and estimate daily, weekly and monthly starrers from the sketches."""
    store = TableSet(spark, resolve_output_folder(spark, "starrers", output_dir))
    entries, feeds = read_tables(spark, data_dir, "entries", "feeds")
    store.replace(DAILY_STARRERS, daily_starrers(entries, feeds))
    store.commit()
    return active_starrers(store.read(DAILY_STARRERS))


def run_approx_star_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long after publication users star articles."""
    return star_delay(*read_tables(spark, data_dir, "entries", "feeds", "categories"))


def run_approx_busiest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed URLs with the highest entry volume."""
    return busiest_feeds(*read_tables(spark, data_dir, "entries", "feeds"))
