"""Vectorized extraction of format and context features for PII candidates."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.batches import RaggedArray, byte_lookup_table
from feedlens.llm.pii_patterns import CUES, KINDS, Candidates
from feedlens.llm.words import LOWERCASE_TABLE, extract_lowercase_tokens

CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

LETTERS = r"a-z\x{C0}-\x{1FFF}"
PUNCTUATION_BYTES = b" .-+(@_:/=!"
IS_DIGIT = byte_lookup_table(string.digits.encode())
DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
IS_UPPERCASE = byte_lookup_table(string.ascii_uppercase.encode())
IS_NON_HEX_LETTER = byte_lookup_table(string.ascii_lowercase[6:].encode())
LUHN_DOUBLES = np.array([sum(divmod(2 * digit, 10)) for digit in range(10)])

# Context before a candidate: an assignment, the username in a URL, the start of a longer token or
# a currency symbol, and other numbers.
LEFT_CONTEXT_PATTERNS = (
    r"[=:>][ \t]*[\"']?$",
    r"://[^\s:/@]*:$",
    r"\w[.,:/-]$|[$€£]$",
    r"\d\s$",
    r"\s\d+\s\d+\s$",
)
# Context after a candidate: the rest of a longer token or a currency, and other numbers.
RIGHT_CONTEXT_PATTERNS = (
    r"^(?:[.,:/-]\d|/\w| ?(?:€|usd\b|eur\b))",
    r"^\s\d",
    r"^\s\d+\s\d+\s",
)


def candidate_features(texts: Sequence[str], candidates: Candidates) -> np.ndarray:
    """Build a feature matrix with one row per candidate. `candidates.rows` indexes into `texts`."""
    source_texts = list(map(texts.__getitem__, candidates.rows.tolist()))

    def slice_texts(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        spans = zip(source_texts, starts.clip(0).tolist(), ends.tolist())
        return pa.array([text[start:end] for text, start, end in spans], pa.string())

    values = RaggedArray.of_texts(slice_texts(candidates.starts, candidates.ends))
    left_context = slice_texts(
        candidates.starts - CONTEXT_CHARACTERS, candidates.starts
    )
    right_context = slice_texts(candidates.ends, candidates.ends + CONTEXT_CHARACTERS)
    columns = [
        *(candidates.kinds == kind for kind in range(len(KINDS))),
        *_character_features(values),
        *_digit_features(values),
        *_context_features(left_context, right_context, candidates.kinds),
    ]
    return np.ascontiguousarray(np.array(columns, np.float32).T)


def _character_features(values: RaggedArray) -> Iterator[np.ndarray]:
    rows = values.rows
    lengths = values.lengths
    lowercased = LOWERCASE_TABLE.take(values.values)
    yield lengths
    yield values.where(IS_UPPERCASE.take(values.values)).lengths / lengths
    yield values.where(IS_NON_HEX_LETTER.take(lowercased)).lengths / lengths
    row_char_keys, counts = np.unique(
        rows.astype(np.uint32) << 8 | lowercased, return_counts=True
    )
    rows = row_char_keys >> 8
    characters = row_char_keys.astype(np.uint8)
    frequencies = counts / lengths[rows]
    yield np.bincount(rows, -frequencies * np.log2(frequencies), len(lengths)).round(1)
    for symbol in PUNCTUATION_BYTES:
        indices = np.flatnonzero(characters == symbol)
        yield np.bincount(rows[indices], counts[indices], len(lengths))


def _digit_features(values: RaggedArray) -> Iterator[np.ndarray]:
    groups, row_offsets = extract_lowercase_tokens(values, IS_DIGIT.take(values.values))
    sizes = RaggedArray(groups.lengths, row_offsets)
    digits = RaggedArray(
        groups.values.astype(np.intp) - ord("0"), groups.offsets[row_offsets]
    )
    has_digits = digits.lengths > 0
    padded_sizes = np.append(sizes.values, 0)
    max_sizes = np.maximum.reduceat(padded_sizes, row_offsets)[:-1]
    yield from (digits.lengths, sizes.lengths)
    for size in (
        padded_sizes[row_offsets[:-1]],
        padded_sizes[row_offsets[1:] - 1],
        max_sizes,
    ):
        yield size * has_digits

    rows = digits.rows
    padded_digits = np.append(digits.values, [0, 0])
    is_doubled = (digits.offsets[rows + 1] - np.arange(len(rows))) % 2 == 0
    luhn_terms = np.where(is_doubled, LUHN_DOUBLES[digits.values], digits.values)
    yield np.bincount(rows, luhn_terms, len(has_digits)) % 10 == 0
    yield np.where(has_digits, padded_digits[digits.offsets[:-1]], -1)

    prefixes = sum(
        padded_digits[groups.offsets[:-1] + i] * 10 ** (2 - i) for i in range(3)
    )
    is_octet = (sizes.values < 3) | (sizes.values == 3) & (prefixes <= 255)
    is_year = (sizes.values == 4) & np.isin(prefixes // 10, (19, 20))
    yield from (sizes.where(~mask).lengths == 0 for mask in (is_octet, is_year))


def _context_features(
    left: pa.Array, right: pa.Array, kinds: np.ndarray
) -> Iterator[np.ndarray]:
    (left, left_indices), (right, right_indices) = _deduplicate_contexts(
        left
    ), _deduplicate_contexts(right)
    all_cues = [cue for cues in CUES.values() for cue in cues]
    cue_rows = np.flatnonzero(
        _matches(left, _build_cue_pattern(all_cues, CONTEXT_WORDS - 1))
    )
    proximity = np.zeros((len(CUES), len(left)), np.int8)
    cue_contexts = left.take(cue_rows)
    for scores, cues in zip(proximity, CUES.values()):
        scores[cue_rows] = sum(
            _matches(cue_contexts, _build_cue_pattern(cues, n))
            for n in range(CONTEXT_WORDS)
        )
    cue_scores = dict(zip(CUES, proximity.take(left_indices, axis=1)))
    yield np.choose(kinds, [cue_scores[kind] for kind in KINDS])
    yield from (
        cue_scores["password"],
        np.maximum(cue_scores["number"], cue_scores["code"]),
    )
    yield from (
        _matches(left, pattern).take(left_indices) for pattern in LEFT_CONTEXT_PATTERNS
    )
    yield from (
        _matches(right, pattern).take(right_indices)
        for pattern in RIGHT_CONTEXT_PATTERNS
    )


def _deduplicate_contexts(contexts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct contexts after mapping digits to 0, and each input's index into them."""
    content, offsets = RaggedArray.of_texts(contexts)
    normalized = np.frombuffer(content.tobytes().translate(DIGITS_TO_ZERO), np.uint8)
    encoded = RaggedArray(normalized, offsets).to_texts().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _build_cue_pattern(cues: Sequence[str], max_words: int) -> str:
    """Build a regex matching a cue followed by up to `max_words` words at the end of a context.

    An intervening multi-digit number prevents a match, since the cue refers to that number instead.
    """
    separator = f"[^0-9{LETTERS}]"
    word = f"(?:[{LETTERS}]+[0-9]?|[0-9])"
    return rf"(?:^|{separator})(?:{'|'.join(cues)})(?:{separator}+{word}){{0,{max_words}}}{separator}*$"


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    if not len(texts):
        return np.zeros(0, bool)
    return np.asarray(pc.match_substring_regex(texts, pattern, ignore_case=True), bool)
