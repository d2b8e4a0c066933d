"""Tests for large files, large flat key prefixes and repeated directory scans."""

import json
import os
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from feedlens.defaults import SITE, SYNC
from feedlens.storage import ranges
from tests.fake_bucket import build_list_response
from tests.samples import expected_multipart_etag, md5, write_tree

PART_BYTES = 4000
FILES = {
    f"{size}.bin": Random(size).randbytes(size)
    for size in (0, 4000, 4001, 12_000, 13_500)
}


@pytest.fixture
def folder(tmp_path, configure) -> str:
    configure(ranges.PIECE_BYTES_SETTING, PART_BYTES)
    return write_tree(tmp_path / "public", FILES)


def checksum(content: bytes, part_bytes: int = PART_BYTES) -> str:
    return (
        expected_multipart_etag(content, part_bytes)
        if len(content) > part_bytes
        else md5(content)
    )


@settings(max_examples=50, deadline=None)
@given(st.lists(st.binary(max_size=30), max_size=5), st.integers(1, 40))
def test_byte_ranges_are_independent_of_chunk_boundaries(
    tmp_path_factory, chunks, range_bytes
):
    root = write_tree(
        tmp_path_factory.mktemp("pieces"),
        {str(n): chunk for n, chunk in enumerate(chunks)},
    )
    sizes = [(f"{root}/{n}", len(chunk)) for n, chunk in enumerate(chunks)]
    content = b"".join(chunks)
    byte_ranges = ranges.split_into_ranges(sizes, range_bytes)
    for start, spans in zip(
        range(0, len(content), range_bytes), byte_ranges, strict=True
    ):
        with ranges.open_spans(spans) as reader:
            assert (
                reader.read(3) + reader.read() == content[start : start + range_bytes]
            )
            reader.seek(1)
            assert (
                reader.read(range_bytes) == content[start + 1 : start + reader.size()]
            )


class ListOnlyClient:
    """Fake S3 client that only supports listing. Each ETag is the caller's task attempt ID."""

    def __init__(self, keys, page_size: int) -> None:
        self.keys, self.page_size = keys, page_size

    def list_objects_v2(self, Bucket, **request):
        task_id = str(TaskContext.get() and TaskContext.get().taskAttemptId())
        objects = {key: {"Key": key, "ETag": task_id, "Size": 0} for key in self.keys}
        return build_list_response(objects, **{"MaxKeys": self.page_size} | request)


EDGE_CASE_KEYS = st.text("ab/.é🙂\U0010ffff", min_size=1, max_size=6)
