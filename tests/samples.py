"""Small test tables. All names, URLs and malformed files in them are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.sources.schemas import SCHEMAS

Tables = dict[str, list[tuple]]

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "null",
    "None",
    "Zebra",
    "apple",
    "é" * 50,
    "🙂" * 51,
    "～ wide",
    '<b>"Tom" & Jerry</b>',
    "line\nbreak\r\ttab }\t\x01 ",
    "back\\slash %s",
)
EDGE_CASE_URLS = (
    None,
    "",
    "https://",
    "http://f1.example/rss",
    "HTTPS://WWW.F1.example/rss// ",
    "https://f1.example/rss#top",
    "https://f2.example:8080/rss?a=1&b=2",
    "ftp://f3.example/rss",
)
EDGE_CASE_FILE_NAMES = (
    "index.html",
    "a.html",
    "B.HTML",
    "sub/index.html",
    "sub/deep/c.html",
    "app.min.js",
    "main.css",
    "logo.PNG",
    "notes.txt",
    "README",
    ".json",
    "..hidden.svg",
    "_draft.ico",
    "trailing.",
    "café [1] 100%+*.jpg",
    ".git/config",
    ".github/x.json",
    "lib/__pycache__/m.pyc",
    ".DS_Store",
    "sub/Thumbs.db",
    "sub/thumbs.db",
    "sub/.git",
)


def utc(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def md5(content: bytes) -> str:
    """Return the MD5 hex digest of `content`."""
    return hashlib.md5(content).hexdigest()


def expected_multipart_etag(content: bytes, part_bytes: int) -> str:
    """Return the ETag for a multipart upload of `content` with the given part size."""
    parts = [
        content[start : start + part_bytes]
        for start in range(0, len(content), part_bytes)
    ]
    return f"{md5(bytes.fromhex(''.join(map(md5, parts))))}-{len(parts)}"


def append_rows(data_dir: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    schema = SCHEMAS[table_name]
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    final_path = table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    temp_path = table_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), temp_path)
    temp_path.rename(final_path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def write_tree(root_dir: Path, files: Mapping[str, bytes]) -> str:
    """Write the files under a local directory and return its path."""
    for rel_path, content in files.items():
        (root_dir / rel_path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / rel_path).write_bytes(content)
    return str(root_dir)


def read_tree(root_dir: Path) -> dict[str, bytes]:
    """Return the contents of all files under a local directory, keyed by relative path."""
    files = (path for path in root_dir.rglob("*") if path.is_file())
    return {path.relative_to(root_dir).as_posix(): path.read_bytes() for path in files}


def feed(feed_id, user_id, category_id=None, title="feed", url=None) -> tuple:
    """Build a row for the feeds table."""
    feed_url = url or f"https://f.example/{feed_id}"
    return feed_id, user_id, category_id, title, feed_url, "https://f.example/"


def make_entry(
    entry_id, feed_id, starred, published="2024-01-01", changed="2024-02-01"
) -> tuple:
    """Build a row for the entries table."""
    timestamps = (published and utc(published), changed and utc(changed))
    return (
        entry_id,
        feed_id,
        starred,
        "ann",
        f"post {entry_id}",
        f"/posts/{entry_id}",
        *timestamps,
    )


def make_small_reader_tables() -> Tables:
    """Build a feed reader dataset small enough to verify its reports by hand."""
    return {
        "users": [(1, "ada"), (2, "Bo"), (3, "cy"), (4, "dee")],
        "categories": [
            (10, 1, "news"),
            (11, 1, "tech"),
            (12, 1, "unused"),
            (20, 2, "tech"),
            (21, 2, "tech"),
            (30, 3, "news"),
        ],
        "feeds": [
            feed(100, 1, 11, "<alpha>"),
            feed(101, 1, 10, "b" * 50),
            feed(102, 1, 11, "c" * 51),
            feed(103, 2, 21, "delta"),
            feed(104, 2, 20, "echo"),
            feed(105, 4, None, "no category"),
            feed(106, 9, None, "no account"),
        ],
        "entries": [
            make_entry(1, 100, True, "2024-01-01", "2024-02-09"),
            make_entry(2, 100, True, "2024-01-03", "2024-02-01"),
            make_entry(3, 101, True, "2024-01-03", "2024-02-02 00:00:00.250"),
            make_entry(4, 100, False, "2024-01-09", "2024-02-10"),
            make_entry(5, 102, None, "2024-01-09", "2024-02-10"),
            make_entry(6, 104, True, "2024-01-02", "2024-02-03"),
            make_entry(7, 103, True, None, "2024-02-04"),
            make_entry(8, 106, True, "2024-01-05", "2024-02-05"),
            make_entry(9, 999, True, "2024-01-06", "2024-02-06"),
        ],
        "feed_icons": [(100, 1), (101, 2), (103, 3), (104, 1), (104, 4)],
        "icons": [
            (1, "image/png", b"abc"),
            (2, "image/png", b""),
            (3, None, b"abc"),
            (4, "image/png", b"x" * 60),
        ],
    }


class RandomValues(Random):
    """Draws values from small ranges so that ties, duplicates and boundary values are common."""

    def one_of(self, *values):
        return self.choice(values)

    def key(self, max_id: int, may_be_null: bool = True) -> int | None:
        """Return an ID up to `max_id`: 1 a third of the time, occasionally null or out of range."""
        invalid_id = self.one_of(max_id + 1, max_id + 2, *[None] * may_be_null)
        return self.choices([1, invalid_id, self.randint(1, max_id)], [4, 1, 7])[0]

    def time(self, start: str, step: timedelta, num_steps: int) -> datetime:
        jitter = timedelta(microseconds=self.one_of(0, 0, 0, 1, -1, 500_000))
        return utc(start) + step * self.randrange(num_steps) + jitter

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))


def make_messy_tables(seed: int = 7) -> Tables:
    """Generate all tables with nulls, ties, dangling IDs, late and duplicate rows, and hot keys."""
    rng = RandomValues(seed)
    num_users = 24
    num_categories = 30
    num_feeds = 260
    num_entries = 700
    num_icons = 12
    feed_urls = [f"https://f{number}.example/rss" for number in range(30)]

    def random_feed_url() -> str | None:
        valid_url = feed_urls[min(int(rng.expovariate(0.2)), len(feed_urls) - 1)]
        return rng.choices([valid_url, rng.choice(EDGE_CASE_URLS)], [6, 1])[0]

    def random_feed_values() -> tuple:
        site_url = rng.one_of(None, "", f"https://s{rng.randrange(400)}.example/")
        return (
            rng.key(num_users),
            rng.key(num_categories),
            rng.choice(EDGE_CASE_TEXTS),
            random_feed_url(),
            site_url,
        )

    def random_timestamp() -> datetime | None:
        outlier = rng.one_of(
            None, utc("1969-12-31 23:59:59.5"), utc("2000-01-01"), utc("2031-05-05")
        )
        return rng.choices(
            [rng.time("2024-09-01", timedelta(hours=12), 246), outlier], [9, 1]
        )[0]

    def random_entry_values() -> tuple:
        author = rng.one_of(
            "Ann Lee", " ann  LEE ", "Ébo", "éBO", "cy & dee", *EDGE_CASE_TEXTS[:3]
        )
        url = rng.one_of(
            random_feed_url(), f"https://p{rng.key(5)}.example/{rng.key(60)}"
        )
        starred = rng.one_of(True, True, False, False, None)
        return (
            rng.key(num_feeds),
            starred,
            author,
            rng.choice(EDGE_CASE_TEXTS),
            url,
            random_timestamp(),
        )

    def make_change_log(num_changes: int, max_id: int, make_values) -> list[tuple]:
        rows, repeated_values = [], make_values()
        for change_id in range(num_changes):
            op = rng.one_of("insert", "update", "update", "delete")
            row = rng.one_of(repeated_values, make_values(), make_values())
            if op == "delete":
                row = (row[0], *[None] * (len(row) - 1))
            changed_at = rng.time("2025-01-01", timedelta(hours=rng.one_of(0.5, 6)), 26)
            rows.append(
                (change_id, op, rng.key(max_id, may_be_null=False), *row, changed_at)
            )
        return rng.with_repeats(rows)

    starter_packs = [
        (num_feeds + 10 * user + n, num_users + 5 + user, 2, "pack", feed_urls[n], None)
        for user in range(1, 7)
        for n in range(user % 2 + 3)
    ]
    titles = ("All", "News", " news ", "TECH", "tech", "Café", *EDGE_CASE_TEXTS[:5])
    images = (
        None,
        b"",
        b"\x89PNG" * 40,
        b"GIF89a",
        b"\xff\xd8\xff",
        b"\0\0\1\0",
        b"<svg",
        b"oops",
    )
    mime_types = (None, "", "image/png", " Image/GIF ; x=1", 'bad"type')
    files = _make_messy_files(rng)
    return {
        "users": [(n, rng.choice(EDGE_CASE_TEXTS)) for n in range(1, num_users + 1)],
        "categories": [
            (n, rng.key(num_users), rng.choice(titles))
            for n in range(1, num_categories + 1)
        ],
        "feeds": [(n, *random_feed_values()) for n in range(1, num_feeds + 1)]
        + starter_packs,
        "entries": [
            (n, *random_entry_values(), random_timestamp())
            for n in range(1, num_entries + 1)
        ],
        "feed_icons": sorted(
            {
                (rng.randint(1, num_feeds + 9), rng.key(num_icons, False))
                for _ in range(num_feeds)
            }
        ),
        "icons": [
            (n, rng.choice(mime_types), images[-n % len(images)])
            for n in range(1, num_icons + 1)
        ],
        "feed_changes": make_change_log(150, num_feeds, random_feed_values),
        "entry_changes": make_change_log(400, num_entries, random_entry_values),
        "site_files": files,
        "remote_objects": _make_messy_objects(rng, files),
        "refresh_runs": rng.with_repeats([_make_messy_run(rng) for _ in range(300)]),
    }


def _make_messy_files(rng: RandomValues) -> list[tuple]:
    link_targets = (
        *EDGE_CASE_FILE_NAMES[:8],
        "",
        "sub/",
        "a.html?x#y",
        "#top",
        "/cdn.example/x",
        "site2/",
    )

    def make_content(file_name: str) -> bytes:
        if not file_name.lower().endswith(".html"):
            return rng.one_of(b"", b"same", b'href="/a.html"', rng.randbytes(9))
        attributes = (rng.one_of("href", "src", "HREF") for _ in range(5))
        links = (
            f'<a {attribute}="/{rng.choice(link_targets)}">' for attribute in attributes
        )
        return "".join(links).encode() + rng.one_of(
            b"", b'\xff src="/bad\xc3.png" href="a.html"'
        )

    def make_json_dump() -> bytes:
        def make_user_data() -> dict:
            feeds = [
                {"feed_id": n, "feed_url": rng.choice(EDGE_CASE_URLS)} for n in range(4)
            ]
            return {
                "name": rng.choice(EDGE_CASE_TEXTS),
                "feed_categories": {"null": {"feeds": feeds}},
            }

        return json.dumps(
            {"user_data": {"1": make_user_data(), "null": make_user_data()}}, indent=1
        ).encode()

    files = [
        (root + file_name, make_content(file_name))
        for root in ("", "site1/", "site2/", "site3/", "Site 4/")
        for file_name in EDGE_CASE_FILE_NAMES
        if rng.random() < 0.8
    ]
    dumps = {
        "site1": make_json_dump(),
        "site2": make_json_dump(),
        "site3": make_json_dump()[:-9],
        "site1/sub": make_json_dump(),
    }
    return files + [(f"{site}/data.json", content) for site, content in dumps.items()]


def _make_messy_objects(rng: RandomValues, files: list[tuple]) -> list[tuple]:
    uploaded = {
        f"site/{path}": content for path, content in files if rng.random() < 0.8
    }
    orphan_keys = (
        "site",
        "site/",
        "site//x",
        "site/site1/",
        "site/site1/old",
        "site2/a",
        "Site/a",
        "/",
    )
    return [
        (
            key,
            rng.one_of('"%s"', '"%s"', '""%s""', "%s", '"%s-2"', '" %s"')
            % md5(content),
            len(content),
            rng.time("2025-01-04", timedelta(hours=1), 100),
            rng.one_of(None, "text/html; charset=utf-8", "application/octet-stream"),
            rng.one_of(None, "public, max-age=300", "public, max-age=3600"),
        )
        for key, content in (uploaded | dict.fromkeys(orphan_keys, b"same")).items()
    ]


def _make_messy_run(rng: RandomValues) -> tuple:
    job = rng.one_of("site1", "site1", "site2", "site3", "SITE3", "", "never")
    finished_at = rng.time("2025-01-04", timedelta(hours=1), 100)
    started_at = finished_at - timedelta(hours=rng.one_of(0, 0.25, 1, 2, 30, -1))
    succeeded = rng.one_of(True, True, False, None) and job != "never"
    return (
        job,
        rng.one_of(*[finished_at] * 7, None),
        succeeded,
        rng.one_of(*[started_at] * 7, None),
    )
