"""Single-file I/O on shared storage, used by tasks and for job commit markers.

A location is a plain path on a mounted file system or a URI that Arrow can open, such as
hdfs://, s3a:// or gs://. Paths are literal: globs and escape sequences are not interpreted.
"""

from __future__ import annotations

import errno
import hashlib
import os
import posixpath
import re
import stat
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 1024 * 1024

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*|)", re.DOTALL)
_TEMP_FILE_NAME = re.compile(r"\.feedlens-[0-9a-f]{32}\.draft")
_ARROW_SCHEMES = {"s3a": "s3"}
_LOCAL_FS = fs.LocalFileSystem()
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size_bytes: int
    changed_ns: int


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and the path within it."""
    uri = _URI.fullmatch(location)
    if not uri or uri[1] == "file":
        return _LOCAL_FS, uri[3] if uri else os.path.abspath(location)
    root = f"{_ARROW_SCHEMES.get(uri[1], uri[1])}://{uri[2] or ''}/"
    if root not in _connections:
        _connections[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _connections[root]
    return filesystem, base_path.rstrip("/") + uri[3]


def mounted_path(location: str) -> str | None:
    """Return the local path of a location, or None if it is not on a mounted file system."""
    filesystem, path = resolve(location)
    return path if isinstance(filesystem, fs.LocalFileSystem) else None


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto `folder`."""
    return "/".join([folder.rstrip("/"), *names])


def inside(folder: str, rel_path: str) -> str:
    """Join an untrusted relative path onto `folder`, rejecting path traversal."""
    if {"", ".", ".."} & set(rel_path.split("/")):
        raise ValueError(f"{rel_path!r} is not a path inside {folder}")
    return join_path(folder, rel_path)


def _get_file_type(location: str) -> fs.FileType:
    filesystem, path = resolve(location)
    try:
        return filesystem.get_file_info(path).type
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return fs.FileType.NotFound


def is_file(location: str) -> bool:
    """Return whether a file exists at `location`."""
    return _get_file_type(location) == fs.FileType.File


def is_folder(location: str) -> bool:
    """Return whether a directory exists at `location`."""
    return _get_file_type(location) == fs.FileType.Directory


def get_file_size(location: str) -> int:
    """Return the size of a file in bytes."""
    with open_file(location) as reader:
        return reader.size()


def list_children(
    folder: str, names: Iterable[str] | None = None
) -> Iterator[DirectoryEntry]:
    """List the direct children of `folder`, including hidden ones, optionally limited to `names`.

    Directory symlinks are not followed. Entries deleted during the listing are skipped, as are
    temporary files that `write_file` leaves behind when an executor is lost.
    """
    return (
        child
        for child in _listed(folder, names)
        if not _TEMP_FILE_NAME.fullmatch(child.name)
    )


def list_names(folder: str) -> Iterator[str]:
    """Yield the entry names in a mounted directory without calling stat on them."""
    with os.scandir(resolve(folder)[1]) as entries:
        yield from (child.name for child in entries)


def _listed(folder: str, names: Iterable[str] | None) -> Iterator[DirectoryEntry]:
    filesystem, path = resolve(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        paths_or_selector = (
            fs.FileSelector(path)
            if names is None
            else [join_path(path, name) for name in names]
        )
        for info in filesystem.get_file_info(paths_or_selector):
            if info.type != fs.FileType.NotFound:
                yield DirectoryEntry(
                    info.base_name, not info.is_file, info.size or 0, info.mtime_ns or 0
                )
        return
    for name in list_names(folder) if names is None else names:
        try:
            file_stat = os.stat(join_path(path, name))
        except FileNotFoundError:
            continue
        if stat.S_ISREG(file_stat.st_mode):
            # Use ctime because, unlike mtime, it can't be backdated by a copy tool.
            yield DirectoryEntry(name, False, file_stat.st_size, file_stat.st_ctime_ns)
        elif stat.S_ISDIR(file_stat.st_mode) and not os.path.islink(
            join_path(path, name)
        ):
            yield DirectoryEntry(name, True, 0, 0)
    # Without this check, a lost mount would look like a directory whose files were all deleted.
    if not os.path.isdir(path):
        raise FileNotFoundError(f"the folder {folder} is gone")


def open_file(location: str) -> pa.NativeFile:
    """Open a seekable reader over a file's raw bytes."""
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def iter_chunks(reader: pa.NativeFile) -> Iterator[bytes]:
    """Yield the remaining bytes of an open file in chunks."""
    while chunk := reader.read(CHUNK_BYTES):
        yield chunk


def compute_md5(reader: pa.NativeFile) -> str:
    """Compute the hex MD5 of an open file, then rewind it to the start."""
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in iter_chunks(reader):
        digest.update(chunk)
    reader.seek(0)
    return digest.hexdigest()


def read_chunks(location: str) -> Iterator[bytes]:
    """Yield a file's bytes in chunks."""
    with open_file(location) as reader:
        yield from iter_chunks(reader)


def read_bytes(location: str) -> bytes:
    """Read a small file fully into memory."""
    with open_file(location) as reader:
        return reader.read()


def make_folder(location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    filesystem, path = resolve(location)
    filesystem.create_dir(path)


def write_file(location: str, chunks: Iterable[bytes]) -> None:
    """Atomically create or replace a file. Readers and retried tasks never see a partial write."""
    filesystem, path = resolve(location)
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f".feedlens-{uuid4().hex}.draft")
    try:
        writer = filesystem.open_output_stream(temp_path, compression=None)
    except FileNotFoundError:
        # Create the directory only when needed: mkdir locks its parent against all other tasks,
        # even if the directory already exists.
        filesystem.create_dir(parent_dir)
        writer = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with writer:
            for chunk in chunks:
                writer.write(chunk)
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
