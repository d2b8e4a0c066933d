"""An inverted index of starred article titles, stored as static files for client-side search.

    index.json                      manifest with the number of files in each of the two folders
    words/<n div 1000>/<n>.json     paginated posting lists: {word, page, word_articles, hits}
    articles/<n div 1000>/<n>.json  articles: {entry_id, url, title, stars}

Each data file is a JSON array. Records are hash-partitioned: n is the CRC-32 of the record key
modulo the number of files, where the key is '<word>:<page>' or the entry id. A word's hits are
sorted by star count descending and split into bounded pages numbered from 0, so the top results
for even the most frequent word require only a few small files.
"""

from __future__ import annotations

import json
import zlib
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    map_from_arrays,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    when,
)

from feedlens.functions.arrays import collect_ordered
from feedlens.functions.text import has_text
from feedlens.operators.groups import GroupSpec
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.tasks import (
    BYTES_PER_TASK,
    RowIterator,
    for_each_partition,
    choose_task_count,
)
from feedlens.sources.tables import read_table
from feedlens.storage.files import join_path, is_file, read_bytes, write_file
from feedlens.storage.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    qualify_location,
    scratch_scope,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
PAGE_HITS = 500
FILE_BYTES = 128 * 1024
FILES_PER_FOLDER = 1000

MANIFEST_FILE = "index.json"
RECORD_SCHEMAS = {
    "words": "word string, page long, word_articles long,"
    " hits array<struct<entry_id: long, positions: array<long>>>",
    "articles": "entry_id long, url string, title string, stars long",
}


def get_starred_articles(entries: DataFrame) -> DataFrame:
    """Return each starred `url` with its star count and the id and title of its lowest-id entry."""
    starred_entries = entries.where(col("starred") & has_text("url"))
    first_entry_aggs = F.min("id").alias("entry_id"), min_by("title", "id").alias(
        "title"
    )
    articles = starred_entries.groupBy("url").agg(
        *first_entry_aggs, count("*").alias("stars")
    )
    return articles.select("entry_id", "url", "title", "stars")


def tokenize_titles(articles: DataFrame) -> DataFrame:
    """Return one row per article and lowercased title `word`, with its 1-based `positions`."""
    words = posexplode(regexp_extract_all(lower("title"), lit(WORD_PATTERN), 0))
    tokens = articles.select("entry_id", "stars", words.alias("place", "word"))
    positions = sort_array(collect_list(col("place").cast("long") + 1))
    return tokens.groupBy("word", "entry_id", "stars").agg(positions.alias("positions"))


def paginate_postings(hits: DataFrame) -> DataFrame:
    """Group the output of `tokenize_titles` into one record per word and page."""
    ranked = GroupSpec.measured(hits, "word").numbered(
        hits, [desc("stars"), "entry_id"], "place"
    )
    pages = ranked.groupBy(
        "word", expr(f"(place - 1) div {PAGE_HITS}").alias("page")
    ).agg(collect_ordered("place", struct("entry_id", "positions")).alias("hits"))
    totals = hits.groupBy("word").agg(count("*").alias("word_articles"))
    return join_group_aggregates(pages, totals, ["word"]).select(
        "word", "page", "word_articles", "hits"
    )


def write_search_index(entries: DataFrame, index_dir: str) -> None:
    """Write the index to `index_dir`, overwriting any existing index.

    The same starred entries produce byte-identical output. Stale files from a previous, larger
    index are emptied. The manifest marks the index as incomplete until all files are written.
    """
    spark = entries.sparkSession
    folder = qualify_location(spark, index_dir)
    with scratch_scope():
        articles = materialize(get_starred_articles(entries))
        pages = paginate_postings(materialize(tokenize_titles(articles)))
        records = _serialize_records(
            pages, "words", concat_ws(":", "word", "page")
        ).union(
            _serialize_records(articles, "articles", col("entry_id").cast("string"))
        )
        record_size = octet_length("record")
        sizes = {
            kind: F.sum(when(col("kind") == kind, record_size))
            for kind in RECORD_SCHEMAS
        }
        records, sizes = materialize_with_metrics(records, **sizes)
        files = {kind: ceil((sizes[kind] or 1) / FILE_BYTES) for kind in RECORD_SCHEMAS}
        previous = (
            _read_manifest(folder)["written"]
            if is_file(join_path(folder, MANIFEST_FILE))
            else files
        )
        written = {kind: max(files[kind], previous[kind]) for kind in RECORD_SCHEMAS}
        _write_manifest(folder, complete=False, files=files, written=written)
        _write_records(records, folder, files, written)
        _write_manifest(
            folder, complete=True, files=files, written=written, page_hits=PAGE_HITS
        )


def read_search_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read an index as one row per word and article."""
    folder = qualify_location(spark, index_dir)
    _require_complete(folder)
    pages, articles = (
        spark.read.json(
            join_path(folder, kind),
            schema,
            multiLine=True,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )
        for kind, schema in RECORD_SCHEMAS.items()
    )
    hits = pages.select("word", "word_articles", inline("hits")).join(
        articles, "entry_id"
    )
    return hits.select("word", "url", "entry_id", "positions", "stars", "word_articles")


def look_up_word(index_dir: str, word: str, page: int = 0) -> list[dict]:
    """Return one page of articles containing `word`, using the same lookup as a browser client."""
    files = _require_complete(str(index_dir))["files"]

    def find_record(kind: str, **key: str | int) -> dict | None:
        number = zlib.crc32(":".join(map(str, key.values())).encode()) % files[kind]
        records = json.loads(read_bytes(_file_location(str(index_dir), kind, number)))
        return next(
            (record for record in records if key.items() <= record.items()), None
        )

    postings = find_record("words", word=word.lower(), page=page) or {"hits": []}
    return [
        find_record("articles", entry_id=hit["entry_id"]) | hit
        for hit in postings["hits"]
    ]


def run_star_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inverted index of starred article titles as static files and read it back."""
    folder = resolve_output_folder(spark, "search", output_dir)
    write_search_index(read_table(spark, data_dir, "entries"), folder)
    return read_search_index(spark, folder)


def _serialize_records(records: DataFrame, kind: str, key: Column) -> DataFrame:
    record_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    checksum = crc32(key.cast("binary"))
    return records.select(lit(kind), checksum, record_json).toDF(
        "kind", "checksum", "record"
    )


def _write_records(
    records: DataFrame, folder: str, files: dict[str, int], written: dict[str, int]
) -> None:
    def write_partition(rows: RowIterator) -> None:
        for file_key, file_rows in groupby(rows, itemgetter("kind", "file")):
            texts = enumerate(row["record"] for row in file_rows if row["record"])
            lines = (
                f"{',' if index else ''}\n{text}".encode() for index, text in texts
            )
            write_file(
                _file_location(folder, *file_key), chain([b"["], lines, [b"\n]\n"])
            )

    def to_map_column(counts: dict[str, int]) -> Column:
        return map_from_arrays(lit(list(counts)), lit(list(counts.values())))

    spark = records.sparkSession
    total_files = sum(written.values())
    bucketed = records.withColumn(
        "file", col("checksum") % to_map_column(files)[col("kind")]
    )
    file_numbers = spark.range(max(written.values())).select(
        "id", explode(to_map_column(written))
    )
    all_files = file_numbers.where("id < value").selectExpr("key as kind", "id as file")
    num_tasks = choose_task_count(
        spark, total_files * FILE_BYTES / BYTES_PER_TASK, worthwhile=total_files
    )
    with_placeholders = bucketed.unionByName(all_files, allowMissingColumns=True)
    partitioned = with_placeholders.repartition(num_tasks, "kind", "file")
    for_each_partition(
        partitioned.sortWithinPartitions("kind", "file", "record"), write_partition
    )


def _file_location(folder: str, kind: str, number: int) -> str:
    return join_path(folder, kind, str(number // FILES_PER_FOLDER), f"{number}.json")


def _read_manifest(folder: str) -> dict:
    return json.loads(read_bytes(join_path(folder, MANIFEST_FILE)))


def _write_manifest(folder: str, **fields: object) -> None:
    write_file(join_path(folder, MANIFEST_FILE), [json.dumps(fields).encode()])


def _require_complete(folder: str) -> dict:
    if not (manifest := _read_manifest(folder))["complete"]:
        raise FileNotFoundError(f"{folder} holds no complete index")
    return manifest
