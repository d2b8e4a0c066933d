"""Write pages as WARC archives and read them back.

Output is byte-for-byte deterministic regardless of input partitioning: key ranges, record ids and
dates depend only on the rows and the layout. This also makes task retries idempotent.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, isnull, lit, octet_length, struct

from feedlens.llm.corpus import null_to_empty, read_corpus
from feedlens.llm.shards import (
    DatasetError,
    KeyRanges,
    commit,
    read_manifest,
    require_uncommitted,
)
from feedlens.llm.warc_records import (
    REVISIT_PROFILE,
    build_compressed_record,
    digest,
    build_http_headers,
    read_records,
    record_id,
    build_target_uri,
)
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.tasks import RowIterator, map_rows, repartition_one_per_task
from feedlens.storage.files import join_path, open_file, write_file
from feedlens.storage.scratch import (
    materialize,
    resolve_output_folder,
    qualify_location,
)

MANIFEST_SCHEMA = (
    "name string, size_bytes long, records long, first_page long, last_page long"
)
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "record_id string, refers_to_record string, url string, date string, archive string, "
    "payload binary"
)
WARCINFO_BLOCK = b"software: feedlens\r\nformat: WARC File Format 1.1\r\n"


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings that control how pages are written to archive files.

    Each task writes about `range_bytes` of pages and rolls over to a new file before the
    compressed size would exceed `file_bytes`. Identical payloads of at least `min_revisit_bytes`
    are deduplicated. Pages have no capture timestamp, so all records use `date`.
    """

    range_bytes: int = 64 * 1024 * 1024
    file_bytes: int = 16 * 1024 * 1024
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages_df: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per page (page_id, url, html) in id order and return the manifest.

    Among pages with identical payloads, the one with the largest id becomes the response record
    and the rest become revisit records. Payloads are shuffled only once: duplicates are detected
    from their digests and flagged by marker rows that go through the same sort.

    Null html is written as an empty payload, a null or empty url becomes `urn:page:<id>`, and null
    ids sort first. Rows with the same id and payload each get a record, and the first with the
    largest url is the response. A record larger than `file_bytes` gets its own file. Extra columns
    are ignored. Empty input produces an empty manifest. Fails if the dataset is already committed.
    """
    spark = pages_df.sparkSession
    folder = qualify_location(spark, folder)
    require_uncommitted(folder)
    payload = null_to_empty("html").cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", F.sha1(payload).alias("sha1"), payload.alias("payload")
    )
    index_df = materialize(
        hashed_df.withColumn("size", octet_length("payload")).drop("payload")
    )

    dedup_candidates_df = index_df.where(col("size") >= layout.min_revisit_bytes)
    originals_df = dedup_candidates_df.groupBy("sha1").agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    markers_df = join_group_aggregates(
        dedup_candidates_df, originals_df.where("pages > 1"), ["sha1"]
    )
    with_markers_df = hashed_df.unionByName(
        markers_df.select("page_id", "sha1", "original"), allowMissingColumns=True
    )
    ranges = KeyRanges.measured(index_df, "page_id", col("size"), layout.range_bytes)
    sorted_df = ranges.sort(
        with_markers_df, "page_id", "sha1", isnull("original"), desc("url")
    )

    def write_partition(rows: RowIterator) -> RowIterator:
        return _write_files(_build_page_records(rows, layout.date), folder, layout)

    commit(map_rows(sorted_df, write_partition, MANIFEST_SCHEMA), folder)
    return read_manifest(spark, folder, MANIFEST_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records committed by `write_archives`, ignoring files not in the manifest."""
    folder = qualify_location(spark, folder)
    location = concat(lit(join_path(folder, "")), "name").alias("location")
    manifest_df = read_manifest(spark, folder, MANIFEST_SCHEMA)
    return read_archive_files(manifest_df.select(location, "size_bytes"))


def read_archive_files(files_df: DataFrame) -> DataFrame:
    """Read all records from .warc or .warc.gz files listed by `location` and optional `size_bytes`.

    Each file is streamed by one task. A size mismatch, digest mismatch or truncated record fails
    the job. A revisit record has a null `payload` but reports the size and digest of the payload
    it refers to. Extra columns in `files_df` are ignored.
    """

    def read_partition(rows: RowIterator) -> RowIterator:
        for row in rows:
            file_name = row["location"].rpartition("/")[2]
            with open_file(row["location"]) as raw_file:
                if row.get("size_bytes") not in (None, raw_file.size()):
                    raise DatasetError(
                        f"{file_name} doesn't have the size that its manifest states"
                    )
                stream = io.BufferedReader(
                    gzip.open(raw_file) if file_name.endswith(".gz") else raw_file
                )
                try:
                    yield from (
                        record | {"archive": file_name}
                        for record in read_records(stream)
                    )
                except (DatasetError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise DatasetError(f"{file_name} is damaged: {error}") from error

    files_df = files_df.select(
        *(name for name in ("location", "size_bytes") if name in files_df.columns)
    )
    return map_rows(
        repartition_one_per_task(files_df, files_df.count()),
        read_partition,
        RECORD_SCHEMA,
    )


def run_page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read back the metadata of each page's record."""
    folder = resolve_output_folder(spark, "archives", output_dir)
    write_archives(read_corpus(spark, data_dir, "pages"), folder)
    return (
        read_archives(spark, folder).where("record_type != 'warcinfo'").drop("payload")
    )


def _build_page_records(rows: RowIterator, date: str) -> Iterator[tuple[dict, bytes]]:
    """Yield each page with its compressed record. Marker rows must precede the pages they flag."""
    for (page_id, sha1), group in groupby(rows, itemgetter("page_id", "sha1")):
        original, occurrence_counter = None, count()
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            occurrence = next(occurrence_counter)
            payload = row["payload"]
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id(page_id, sha1, occurrence),
                "WARC-Date": date,
                "WARC-Target-URI": build_target_uri(page_id, row["url"]),
                "WARC-Payload-Digest": f"sha1:{digest(payload)}",
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            block = build_http_headers(len(payload))
            if original and (occurrence or original["page_id"] != page_id):
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": record_id(original["page_id"], sha1, 0),
                    "WARC-Refers-To-Target-URI": build_target_uri(**original),
                    "WARC-Refers-To-Date": date,
                    "Refers-To-Page-ID": original["page_id"],
                }
            else:
                block += payload
            yield row, build_compressed_record(fields, block)


def _write_files(
    records: Iterator[tuple[dict, bytes]], folder: str, layout: ArchiveLayout
) -> RowIterator:
    """Stream one key range's records into files and yield a manifest entry for each file."""
    pending = next(records, None)

    def iter_file_contents(entry: dict) -> Iterator[bytes]:
        nonlocal pending
        warcinfo = _build_warcinfo_record(entry["name"], layout.date)
        entry["size_bytes"] = len(warcinfo)
        yield warcinfo
        while pending:
            page, record = pending
            size_bytes = entry["size_bytes"] + len(record)
            if entry["records"] and size_bytes > layout.file_bytes:
                return
            entry["records"] += 1
            entry |= {"size_bytes": size_bytes, "last_page": page["page_id"]}
            yield record
            pending = next(records, None)

    file_counter = count()
    while pending:
        first_page = pending[0]
        file_name = f"pages-{first_page['range']:06}-{next(file_counter):06}.warc.gz"
        entry = {"name": file_name, "records": 0, "first_page": first_page["page_id"]}
        write_file(join_path(folder, file_name), iter_file_contents(entry))
        yield entry


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return build_compressed_record(fields, WARCINFO_BLOCK)
