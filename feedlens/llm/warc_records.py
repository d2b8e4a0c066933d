"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import product
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from feedlens.llm.shards import DatasetError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
GZIP_WINDOW_BITS = 31
BLANK_LINE = b"\r\n\r\n"
BASE32_PAIRS = [
    "".join(pair) for pair in product(string.ascii_uppercase + "234567", repeat=2)
]


def digest(content: bytes) -> str:
    """Return the SHA-1 of `content` as uppercase base32, avoiding the slower `base64` module."""
    sha1_int = int.from_bytes(hashlib.sha1(content).digest())
    return "".join(
        [BASE32_PAIRS[sha1_int >> shift & 1023] for shift in range(150, -1, -10)]
    )


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived from `key_parts`."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr(key_parts))}>"


def build_target_uri(page_id: int | None, url: str | None) -> str:
    """Percent-encode `url` for use in a header, or return a placeholder URN if it is missing."""
    return quote(url, URI_PUNCTUATION) if url else f"urn:page:{page_id}"


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP response headers for an HTML page."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_headers("HTTP/1.1 200 OK", fields)


def build_compressed_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, computing its length and block digest."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    record = _format_headers("WARC/1.1", fields | computed_fields) + block + BLANK_LINE
    return zlib.compress(record, wbits=GZIP_WINDOW_BITS)


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an uncompressed stream, verifying their SHA-1 digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise DatasetError("a record doesn't start with a WARC version")
        fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(_parse_int(fields.get("content-length")) or 0)
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise DatasetError("a record is cut off")
        _verify_digest(fields.get("warc-block-digest"), block)
        yield _described(fields, block)


def _described(fields: dict[str, str], block: bytes) -> dict:
    http_headers, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(BLANK_LINE)
    expected_digest = fields.get("warc-payload-digest")
    if fields.get("warc-type") == "revisit":
        payload_size = _parse_int(
            _fields(http_headers.splitlines()[1:]).get("content-length")
        )
        payload = None
        payload_digest = expected_digest and expected_digest.removeprefix("sha1:")
    else:
        payload_size = len(payload)
        payload_digest = _verify_digest(expected_digest, payload)
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "payload_bytes": payload_size,
        "payload_digest": payload_digest,
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload": payload,
    }


def _format_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, ""
    for line in b"\n".join(lines).decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _verify_digest(expected: str | None, content: bytes) -> str:
    actual = digest(content)
    if expected and expected.startswith("sha1:") and expected[5:].upper() != actual:
        raise DatasetError(f"content doesn't match its digest {expected}")
    return actual
