"""Count the tokens in every prefix of a text for byte-level BPE from the tokenizers library.

These tokenizers pre-tokenize text into words and encode each word independently. A prefix splits
the same way as the full text, except in three cases at the end of the prefix:

    whitespace      a run is split before its last character if a word follows, but not at the end
    contractions    an incomplete one, such as 'r of 're, splits into an apostrophe and a letter
    added tokens    an incomplete one, such as part of <|endoftext|>, is encoded as ordinary text
"""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedlens.llm.batches import RaggedArray, ragged_indices, lengths_to_offsets
from feedlens.llm.prefix_bpe import WordCounter
from feedlens.llm.tokenizing import supports_word_caching
from feedlens.settings import SettingsError

# Words are runs of one class: whitespace, letter, digit or other. These sample the first three.
CHAR_CLASS_SAMPLES = "\ta1"
WHITESPACE_CLASS = 0
# English suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("d", "ll", "m", "re", "s", "t", "ve")


class BytePrefixCounter:
    """Count prefix tokens for a JSON-defined byte-level BPE tokenizer with no normalization."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not supports_word_caching(tokenizer) or tokenizer.model.dropout:
            raise SettingsError("prefix counts need plain byte-level BPE")
        if any(inner in outer for inner, outer in permutations(added_tokens, 2)):
            raise SettingsError(
                "prefix counts need added tokens of which none holds another"
            )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        byte_decoder = _remapped_bytes()
        merges = json.loads(tokenizer.to_str())["model"]["merges"]
        pairs = [
            (left.translate(byte_decoder), right.translate(byte_decoder))
            for left, right in merges
        ]
        pieces = dict.fromkeys([*map(chr, range(256)), *map("".join, pairs)])
        merge_ranks = {
            pair: rank for rank, pair in enumerate(pairs) if pieces.keys() >= set(pair)
        }
        self._words = WordCounter(list(pieces), merge_ranks, "latin-1")

    def tables(self, texts: pa.Array) -> RaggedArray:
        """Return the token counts of each text's first 0, 1, 2, ... code points (null as empty)."""
        strings = texts.cast(pa.string()).fill_null("").to_pylist()
        offsets = lengths_to_offsets([len(text) for text in strings])
        added_token_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(offsets.tolist(), strings)
            for match in self._added.finditer(text)
        ]
        starts, ends = np.array(added_token_spans, np.intp).reshape(-1, 2).T
        counts = self._counts("".join(strings), np.concatenate([offsets, ends]))
        deltas = np.diff(counts, prepend=0)
        deltas[ends] = counts[starts] + 1 - counts[ends - 1]
        counts = np.cumsum(deltas, dtype=np.int32)

        sizes = np.diff(offsets) + 1
        rows, positions = ragged_indices(sizes)
        return RaggedArray(
            counts[offsets[rows] + positions] - counts[offsets][rows],
            lengths_to_offsets(sizes),
        )

    def _counts(self, text: str, breaks: np.ndarray) -> np.ndarray:
        """Return the token count before each position, restarting encoding at each of `breaks`."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        text_bytes = np.frombuffer(text.encode(), np.uint8)
        byte_offsets = np.flatnonzero(np.append(text_bytes & 0xC0 != 0x80, True))
        classes = _classify_code_points(code_points)
        is_break = np.zeros(len(code_points) + 1, bool)
        is_break[breaks] = True
        is_word_start = is_break.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        run_offsets = np.flatnonzero(is_word_start)
        space_runs = np.flatnonzero(
            (classes[run_offsets[:-1]] == WHITESPACE_CLASS) & ~is_break[run_offsets[1:]]
        )
        space_ends = run_offsets[space_runs + 1]
        is_word_start[space_ends - 1] = True
        is_word_start[space_ends] = code_points[space_ends - 1] != ord(" ")
        starts, ends = _find_contractions(code_points, is_word_start, is_break)
        is_word_start[starts + 1], is_word_start[ends] = False, True

        deltas = self._words.rises(
            RaggedArray(text_bytes, byte_offsets[is_word_start]).to_texts()
        )
        counts = lengths_to_offsets(deltas.values)[byte_offsets]
        starts = starts[ends - starts > 2]
        counts[starts + 2] = counts[starts] + 2
        space_runs = space_runs[space_ends - run_offsets[space_runs] > 1]
        space_deltas = self._words.rises(
            RaggedArray(text_bytes, byte_offsets[run_offsets])
            .to_texts()
            .take(space_runs)
        )
        space_token_counts = np.diff(
            lengths_to_offsets(space_deltas.values)[space_deltas.offsets]
        )
        counts[run_offsets[space_runs + 1]] = (
            counts[run_offsets[space_runs]] + space_token_counts
        )
        return counts


def _find_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, is_break: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of contractions whose apostrophe starts a word."""
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    spans = []
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_break[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        spans.append([starts, starts + 1 + len(suffix)])
    return np.concatenate(spans, axis=1)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    class_lookup[distinct_codes] = [
        _classify_character(chr(code)) for code in distinct_codes.tolist()
    ]
    return class_lookup.take(code_points)


@cache
def _classify_character(character: str) -> int:
    """Classify using the library's pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        *(len(pre_tokenize(sample + character)) for sample in CHAR_CLASS_SAMPLES),
        1,
    ].index(1)


def _remapped_bytes() -> dict[int, int]:
    """Map vocabulary code points from 256 up to the non-printable bytes they encode, in order."""
    printable = set(map(ord, ByteLevel.alphabet()))
    return dict(enumerate((byte for byte in range(256) if byte not in printable), 256))
