"""Split text into words, and compute 64-bit hashes of words and n-grams."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from feedlens.llm.batches import (
    RaggedArray,
    byte_lookup_table,
    ragged_indices,
    lengths_to_offsets,
)

NON_WHITESPACE = ~byte_lookup_table(b" \t\n\v\f\r")
NON_ASCII = byte_lookup_table(range(128, 256))
LETTER = byte_lookup_table(string.ascii_letters.encode()) | NON_ASCII
LETTER_OR_DIGIT = LETTER | byte_lookup_table(string.digits.encode())
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def hash_words(texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE) -> RaggedArray:
    """Hash each text's words (maximal runs of `word_bytes`) after lowercasing ASCII letters."""
    content, offsets = RaggedArray.of_texts(texts)
    in_word = word_bytes.take(content)
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    hashes = hash_spans(LOWERCASE_TABLE.take(content), starts, inclusive_ends + 1)
    return RaggedArray(hashes, np.searchsorted(starts, offsets))


def extract_lowercase_tokens(
    content: RaggedArray, in_token: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Extract maximal runs of the bytes selected by `in_token`, lowercasing ASCII letters.

    Returns the tokens and the index of each text's first token.
    """
    prev_in_token = np.zeros(len(in_token) + 1, bool)
    prev_in_token[1:] = in_token
    prev_in_token[content.offsets] = False
    is_token_start = in_token & ~prev_in_token[:-1]
    token_bytes = LOWERCASE_TABLE.take(content.values[in_token])
    tokens = RaggedArray(
        token_bytes,
        np.append(np.flatnonzero(is_token_start[in_token]), len(token_bytes)),
    )
    return tokens, np.searchsorted(np.flatnonzero(is_token_start), content.offsets)


def hash_word_sequences(
    seeds: np.ndarray,
    word_hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    steps: range,
) -> np.ndarray:
    """Mix the word hashes at `starts + step` into each seed, using zero at or beyond `ends`."""
    word_hashes = np.append(word_hashes, np.uint64(0))
    for step in steps:
        positions = starts + step
        seeds = mix64(
            seeds + word_hashes.take(positions, mode="clip") * (positions < ends)
        )
    return seeds


def shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of `width` words. Shorter texts produce one shingle, empty texts none."""
    counts = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
    row_indices, positions = ragged_indices(counts)
    starts = word_hashes.offsets[row_indices] + positions
    ends = word_hashes.offsets[row_indices + 1]
    hashes = hash_word_sequences(
        np.zeros(len(row_indices), np.uint64),
        word_hashes.values,
        starts,
        ends,
        range(width),
    )
    return RaggedArray(hashes, lengths_to_offsets(counts))


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks, mixing every chunk with the remaining length."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(content), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    span_indices, chunk_indices = ragged_indices(chunk_counts)
    chunk_starts = starts[span_indices] + 8 * chunk_indices
    remaining_bytes = (ends[span_indices] - chunk_starts).astype(np.uint64)
    chunks = uint64_windows[chunk_starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining_bytes * GOLDEN_GAMMA))
    return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))
