"""Key range splitting to parallelize the listing of a single flat prefix.

Bucket listings are sorted, paginated, and can start after any string. A task that has read a few
pages without reaching the end splits the remainder into ranges for other tasks, which may split
them again. Split points are heuristic, but the ranges always cover the remainder exactly once.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

MAX_UNICODE_CHAR = "\U0010ffff"
MAX_SPLITS_PER_POSITION = 64


class KeyRange(NamedTuple):
    """The keys and subfolders directly under `prefix` in the interval (`after`, `until`]."""

    prefix: str
    after: str = ""
    until: str | None = None

    @classmethod
    def parse(cls, text: str) -> KeyRange:
        """Deserialize a range from the JSON produced by `str`."""
        return cls(*json.loads(text))

    def __str__(self) -> str:
        return json.dumps(self)

    def ends_before(self, key: str) -> bool:
        """Return whether `key` sorts after the range's upper bound."""
        return self.until is not None and key > self.until

    def holds(self, key: str) -> bool:
        """Return whether a key or subfolder name is within the range."""
        return key > self.after and not self.ends_before(key)

    def rest(
        self, listed_keys: Sequence[str], has_keys: Callable[[KeyRange], bool]
    ) -> list[KeyRange]:
        """Split the part of the range that follows `listed_keys` into subranges.

        A binary search finds the first character position at which the remaining keys differ. Split
        points are generated at that position and the next, from characters seen in `listed_keys`.
        """
        last_key = max(listed_keys)

        def has_keys_diverging_by(index: int) -> bool:
            return has_keys(
                self._replace(after=last_key[: index + 1] + MAX_UNICODE_CHAR)
            )

        position = bisect_left(
            range(len(last_key)), True, lo=len(self.prefix), key=has_keys_diverging_by
        )
        alphabet = sorted(
            {char for key in listed_keys for char in key[len(self.prefix) :]}
        )
        split_chars = alphabet[:: ceil(len(alphabet) / MAX_SPLITS_PER_POSITION) or 1]
        candidates = {
            last_key[:end] + char
            for end in (position, position + 1)
            for char in split_chars
        }
        split_points = sorted(
            point
            for point in candidates - {self.until}
            if point > last_key and self.holds(point)
        )
        return [
            KeyRange(self.prefix, *bounds)
            for bounds in pairwise([last_key, *split_points, self.until])
        ]
