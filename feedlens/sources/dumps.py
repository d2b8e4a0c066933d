"""Import the public data.json dumps of other reading groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    from_json,
    inline,
    isnull,
    json_array_length,
    lit,
    map_values,
    schema_of_variant,
    substring_index,
    try_validate_utf8,
    when,
)

from feedlens.functions.markup import concat_parts
from feedlens.sources.tables import read_table
from feedlens.storage.scratch import materialize, resolve_output_folder, scratch_scope
from feedlens.storage.table_set import TableSet

SUBSCRIPTIONS = "subscriptions"
QUARANTINE = "quarantine"

# Text fields are declared as variants, because a string column would accept any JSON value.
DUMP_SCHEMA = """
    user_data map<string, struct<
        name: variant,
        feed_categories: map<string, struct<
            feeds: array<struct<feed_id: bigint, feed_title: variant, feed_url: variant>>
        >>
    >>,
    _unreadable string
"""
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}


def parse_dumps(files: DataFrame) -> DataFrame:
    """Parse each '<site>/data.json' into site, rel_path, ok, and `user_data` or raw `content`.

    A dump is valid (`ok`) if it is a single complete UTF-8 JSON object, its user_data is an object,
    and every imported value has the expected JSON type. Only invalid dumps retain `content`.
    """
    text = try_validate_utf8(col("content").cast("string"))
    parsed = files.where(col("rel_path").rlike(r"\A[^/]+/data\.json\z")).select(
        substring_index("rel_path", "/", 1).alias("site"),
        "rel_path",
        "content",
        _is_single_json_value(text).alias("is_one_value"),
        from_json(text, DUMP_SCHEMA, STRICT_JSON).alias("dump"),
    )
    user_data = col("dump.user_data")
    is_valid = (
        col("is_one_value")
        & isnull("dump._unreadable")
        & user_data.isNotNull()
        & ~_has_mistyped_text(user_data)
    )
    return parsed.withColumn("ok", coalesce(is_valid, lit(False))).select(
        "site",
        "rel_path",
        "ok",
        when(col("ok"), user_data).alias("user_data"),
        when(~col("ok"), col("content")).alias("content"),
    )


def dump_subscriptions(dumps: DataFrame) -> DataFrame:
    """Flatten valid dumps to one row per feed subscription."""
    return (
        dumps.where("ok")
        .select("site", explode("user_data").alias("user_key", "shelf"))
        .select(
            "site",
            "user_key",
            col("shelf.name").cast("string").alias("user_name"),
            explode("shelf.feed_categories").alias("category", "folder"),
        )
        .select("site", "user_key", "user_name", "category", inline("folder.feeds"))
        .withColumns(
            {name: col(name).cast("string") for name in ("feed_title", "feed_url")}
        )
    )


def import_dumps(files: DataFrame, import_dir: str) -> TableSet:
    """Write subscriptions from valid dumps, and quarantine the path and content of invalid ones."""
    table_set = TableSet(files.sparkSession, import_dir)
    with scratch_scope():
        dumps = materialize(parse_dumps(files))
        table_set.replace(SUBSCRIPTIONS, dump_subscriptions(dumps))
        table_set.replace(
            QUARANTINE, dumps.where("not ok").select("site", "rel_path", "content")
        )
    table_set.commit()
    return table_set


def _is_single_json_value(text: Column) -> Column:
    """Check that `text` is exactly one JSON value, since Spark's parser ignores trailing content."""
    wrapped_length = json_array_length(concat_parts("[", text, "]"))
    length_with_sentinel = json_array_length(concat_parts("[", text, ",0]"))
    return (wrapped_length == 1) & (length_with_sentinel == 2)


def _has_mistyped_text(user_data: Column) -> Column:
    def is_mistyped(value: Column) -> Column:
        return ~schema_of_variant(value).isin("STRING", "VOID")

    def has_mistyped_feed(category: Column) -> Column:
        return exists(
            category.feeds,
            lambda feed: is_mistyped(feed.feed_title) | is_mistyped(feed.feed_url),
        )

    def has_mistyped_field(shelf: Column) -> Column:
        return is_mistyped(shelf["name"]) | exists(
            map_values(shelf.feed_categories), has_mistyped_feed
        )

    return coalesce(exists(map_values(user_data), has_mistyped_field), lit(False))


def run_dump_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import all dumps and return their subscriptions, plus one ok=false row per invalid dump."""
    files = read_table(spark, data_dir, "site_files")
    table_set = import_dumps(files, resolve_output_folder(spark, "dumps", output_dir))
    subscriptions = table_set.read(SUBSCRIPTIONS)
    invalid_rows = table_set.read(QUARANTINE).select("site", lit(False).alias("ok"))
    valid_rows = subscriptions.select(
        "site", lit(True).alias("ok"), *subscriptions.columns[1:]
    )
    return valid_rows.unionByName(invalid_rows, allowMissingColumns=True)
