"""An S3 client that keeps its bucket and its requests in a folder, which all tasks can see."""

from __future__ import annotations

import pickle
import time
from pathlib import Path
from feedlens.settings import BucketSettings
from tests.samples import md5

# These credentials are made up for the tests.
SETTINGS = BucketSettings("test-bucket", "made-up-key", "made-up-secret")
PAGE_SIZE = 3


def build_list_response(
    objects,
    Prefix,
    Delimiter="",
    MaxKeys=PAGE_SIZE,
    StartAfter="",
    ContinuationToken="",
) -> dict:
    """The reply to a listing request. It names a subfolder if any key in it is after the start."""
    found = {}
    for key, stored in sorted(objects.items()):
        folder, slash, _ = key.removeprefix(Prefix).partition("/")
        if key.startswith(Prefix) and key > StartAfter:
            is_nested = Delimiter and slash
            found[f"{Prefix}{folder}/" if is_nested else key] = (
                None if is_nested else stored
            )
    names = [name for name in found if name > ContinuationToken]
    return {
        "Contents": [found[name] for name in names[:MaxKeys] if found[name]],
        "CommonPrefixes": [
            {"Prefix": name} for name in names[:MaxKeys] if not found[name]
        ],
        "IsTruncated": len(names) > MaxKeys,
        "NextContinuationToken": max(names[:MaxKeys], default=None),
    }
