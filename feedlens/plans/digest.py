"""An archive of each week's most starred articles."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_distinct,
    desc,
    format_string,
    lit,
    min_by,
)

from feedlens.functions.arrays import collect_ordered
from feedlens.functions.markup import to_json_object
from feedlens.functions.times import timestamp_literal, utc_text, utc_week
from feedlens.operators.ranking import top_n_per_group
from feedlens.operators.tasks import create_local_df
from feedlens.plans.articles import get_user_articles
from feedlens.plans.lookups import get_timestamped_stars
from feedlens.sources.tables import read_tables
from feedlens.storage.documents import to_inline_files, save_contents
from feedlens.storage.files import join_path, list_children, is_file, make_folder
from feedlens.storage.scratch import (
    resolve_output_folder,
    qualify_location,
    scratch_scope,
)

WEEK_FILE_TEMPLATE = "week_start=%s/digest.json"
ARCHIVE_SCHEMA = (
    "position long, url string, title string, starrers long, last_changed_at string,"
    " week_start date"
)


def weekly_digest(entries: DataFrame, feeds: DataFrame, limit: int = 20) -> DataFrame:
    """Return the articles starred by the most users in each UTC week, starting on Monday.

    Ties are broken by latest change time, then URL. `title` comes from the lowest entry ID.
    """
    articles = (
        get_user_articles(get_timestamped_stars(entries), feeds)
        .groupBy(utc_week("changed_at").alias("week_start"), "url")
        .agg(
            min_by("title", "id").alias("title"),
            count_distinct("user_id").alias("starrers"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    order_by = [desc("starrers"), desc("last_changed_at"), "url"]
    top_articles = top_n_per_group(articles, ["week_start"], order_by, limit)
    return top_articles.select("week_start", "position", *articles.columns[1:])


def write_digest_archive(
    entries: DataFrame,
    feeds: DataFrame,
    archive_dir: str,
    weeks: Collection[date] = (),
    limit: int = 20,
) -> None:
    """Write one JSON Lines file per week containing a date in `weeks` (default: all weeks).

    Each file is replaced atomically, and other weeks are left unchanged. A week that no
    longer has any stars is overwritten with an empty file.
    """
    spark = entries.sparkSession
    folder = qualify_location(spark, archive_dir)
    make_folder(folder)
    week_starts = sorted({day - timedelta(days=day.weekday()) for day in weeks})
    if week_starts:
        entries = _filter_by_weeks(entries, week_starts)
    target_weeks = week_starts or [
        child.name.partition("=")[2] for child in list_children(folder)
    ]
    existing_files = [{"rel_path": WEEK_FILE_TEMPLATE % week} for week in target_weeks]
    existing_files = [
        file for file in existing_files if is_file(join_path(folder, file["rel_path"]))
    ]

    last_changed_at = utc_text("last_changed_at").alias("last_changed_at")
    json_line = concat(
        to_json_object("position", "url", "title", "starrers", last_changed_at),
        lit("\n"),
    )
    files = (
        weekly_digest(entries, feeds, limit)
        .groupBy(
            format_string(WEEK_FILE_TEMPLATE, col("week_start").cast("string")).alias(
                "rel_path"
            )
        )
        .agg(array_join(collect_ordered("position", json_line), "").alias("content"))
        .join(
            create_local_df(spark, existing_files, "rel_path string"),
            "rel_path",
            "full",
        )
    )
    with scratch_scope():
        save_contents(to_inline_files(files.fillna("")), folder)


def read_digest_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived digests with the same schema as `weekly_digest`."""
    raw = spark.read.json(archive_dir, schema=ARCHIVE_SCHEMA, mode="FAILFAST")
    typed = raw.withColumn("last_changed_at", col("last_changed_at").cast("timestamp"))
    return typed.select("week_start", *raw.columns[:-1])


def _filter_by_weeks(entries: DataFrame, week_starts: list[date]) -> DataFrame:
    """Filter entries to the given weeks. The redundant range filter enables predicate pushdown."""
    bounds = (week_starts[0], week_starts[-1] + timedelta(weeks=1))
    in_range = col("changed_at").between(
        *(timestamp_literal(datetime.combine(day, time())) for day in bounds)
    )
    return entries.where(in_range & utc_week("changed_at").isin(week_starts))


def run_weekly_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weekly digest archive and read it back."""
    folder = resolve_output_folder(spark, "digest", output_dir)
    write_digest_archive(*read_tables(spark, data_dir, "entries", "feeds"), folder)
    return read_digest_archive(spark, folder)
