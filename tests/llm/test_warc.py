"""WARC archives must contain each page exactly once, in order, and be byte-identical across runs."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PythonException

from feedlens.llm.shards import DatasetError
from feedlens.llm.warc import (
    ArchiveLayout,
    read_archive_files,
    read_archives,
    run_page_archives,
    write_archives,
)
from feedlens.llm.warc_records import build_compressed_record, read_records
from tests.comparing import collect_rows
from tests.llm.corpora import generate_text, read_table_rows, table
from tests.samples import read_tree

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_LAYOUT = ArchiveLayout(range_bytes=60_000, file_bytes=8000)

# All pages are synthetic, including those that mimic WARC record boundaries and headers.
PAGES = [
    *(
        (n * 37 % 211, f"https://example.com/{n}", generate_text(n if n % 3 else 0, 60))
        for n in range(200)
    ),
    (300, None, None),
    (301, "", ""),
    (302, "https://example.com/a b\r\nWARC-Type: x/é", "\r\n\r\nWARC/1.1\r\n🙂\x00"),
    (-303, "https://example.com/long", generate_text(1, 20_000)),
    (None, "https://example.com/nameless", "twice"),
    (304, "https://example.com/twice", "twice"),
    (304, "https://example.com/twice", "twice"),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    page_id_by_payload, records = {}, []
    for page_id, _, html in sorted(
        pages, key=lambda p: (p[0] is not None, p[0]), reverse=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in page_id_by_payload else "response"
        records.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                page_id_by_payload.get(payload),
            )
        )
        page_id_by_payload.setdefault(payload, page_id)
    return sorted(records, key=repr)


def summaries(records: list[dict]) -> list[tuple]:
    return sorted((tuple(record.values())[:5] for record in records), key=repr)


def test_sample_data_round_trips(spark, sample_dir):
    pages = [
        (p["page_id"], p["url"], p["html"])
        for p in read_table_rows(sample_dir, "pages")
    ]
    assert summaries(
        collect_rows(run_page_archives(spark, sample_dir))
    ) == expected_records(pages)


def test_edge_case_pages_round_trip_identically_across_partitionings(spark, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    manifest = collect_rows(
        write_archives(table(spark, PAGES, PAGE_SCHEMA), first_dir, SMALL_FILE_LAYOUT)
    )
    write_archives(
        table(spark, PAGES[::-1], PAGE_SCHEMA).repartition(7),
        second_dir,
        SMALL_FILE_LAYOUT,
    )
    files = read_tree(first_dir)
    repartitioned_files = read_tree(second_dir)
    assert files == repartitioned_files
    assert len({entry["name"].split("-")[1] for entry in manifest}) > 1
    for entry in manifest:
        assert len(files[entry["name"]]) == entry["size_bytes"]
        assert (
            entry["size_bytes"] <= SMALL_FILE_LAYOUT.file_bytes or entry["records"] == 1
        )

    stream = gzip.decompress(b"".join(files[entry["name"]] for entry in manifest))
    page_ids = [
        r["page_id"]
        for r in read_records(io.BytesIO(stream))
        if r["page_id"] is not None
    ]
    assert page_ids == sorted(page[0] for page in PAGES if page[0] is not None)

    (first_dir / "pages-left-by-a-lost-task.warc.gz").write_bytes(b"ignored")
    records = collect_rows(
        read_archives(spark, first_dir).where("record_type != 'warcinfo'")
    )
    assert summaries(records) == expected_records(PAGES)
    records_by_id = {r["record_id"]: r for r in records}
    html_by_page_id = {page[0]: page[2] or "" for page in PAGES}
    assert len(records_by_id) == len(PAGES)
    for record in records:
        response = records_by_id[record["refers_to_record"] or record["record_id"]]
        assert response["payload"].decode() == html_by_page_id[record["page_id"]]


def test_small_payloads_skip_deduplication_and_corruption_is_detected(spark, tmp_path):
    pages_df = table(
        spark, [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGE_SCHEMA
    )
    write_archives(pages_df, tmp_path, ArchiveLayout(min_revisit_bytes=3))
    revisits_df = read_archives(spark, tmp_path).where("record_type = 'revisit'")
    assert revisits_df.select("page_id", "refers_to").collect() == [(2, 3)]
    with pytest.raises(DatasetError, match="already holds"):
        write_archives(pages_df, tmp_path)
    (archive_file,) = tmp_path.glob("*.gz")
    archive_file.write_bytes(archive_file.read_bytes()[:-40] + bytes(40))
    with pytest.raises(PythonException, match="is damaged"):
        read_archives(spark, tmp_path).collect()


def test_rejects_block_digest_mismatch():
    record = gzip.decompress(
        build_compressed_record({"WARC-Type": "resource"}, b"right")
    )
    with pytest.raises(DatasetError, match="digest"):
        list(read_records(io.BytesIO(record.replace(b"right", b"wrong"))))


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Date: one\r\n two\r\nContent-Length: 2\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(header + b"hi\r\n\r\n")
    records_df = read_archive_files(
        table(spark, [(str(tmp_path / "a.warc"),)], "location string")
    )
    actual = records_df.select("record_type", "date", "payload").collect()
    assert actual == [("resource", "one two", b"hi")]


def test_empty_table_round_trips(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), tmp_path).isEmpty()
    assert read_archives(spark, tmp_path).isEmpty()
