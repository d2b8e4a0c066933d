"""Bit-parallel search for words at edit distance 1, with 64 comparisons per machine word.

The index stores one bitset over the words for each (position, letter) pair. A word is compared with
all others in its block by scanning its letters from left to right and maintaining four bitsets: the
words that match exactly so far, and those that match after one substitution, deletion or insertion.
The last two look up the index one position to the left or to the right.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feedlens.llm.batches import ragged_indices, lengths_to_offsets

ALL_BITS = ~np.uint64(0)


class NeighbourMatches(NamedTuple):
    """Each word's neighbour count and the row index of its first neighbour, or -1 if none."""

    counts: np.ndarray
    firsts: np.ndarray


def build_bit_slices(letters: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a bitset per position and letter, with bit r set if `letters[position, r]` matches."""
    positions, rows = np.indices(letters.shape, sparse=True)
    slices = np.zeros(
        (len(letters), alphabet_size, (letters.shape[1] + 63) // 64), np.uint64
    )
    flat_indices = np.ravel_multi_index((positions, letters, rows // 64), slices.shape)
    bits = np.broadcast_to(1 << rows.astype(np.uint64) % 64, letters.shape)
    np.add.at(slices.reshape(-1), flat_indices.ravel(), bits.ravel())
    return slices


def find_word_neighbours(
    letters: np.ndarray, is_long: np.ndarray, block_offsets: np.ndarray
) -> NeighbourMatches:
    """Find the words at edit distance 1 within each block.

    Block b spans the rows from `block_offsets[b]` to `block_offsets[b + 1]`. Its words are
    identical outside a window, in which those not marked `is_long` are one letter shorter.
    `letters` holds code points by position and row, for the window plus one extra position. A pair
    only matches if at least one word is long and they first differ within the window, so no two
    windows report the same pair.
    """
    alphabet, letters = np.unique(letters, return_inverse=True)
    index = build_bit_slices(letters, len(alphabet))
    ((short_mask, long_mask),) = build_bit_slices(is_long[None].astype(np.intp), 2)

    # Each lane compares one query word with the rows of its block that share one 64-bit chunk.
    starts, ends = (
        np.repeat(bound, np.diff(block_offsets))
        for bound in (block_offsets[:-1], block_offsets[1:])
    )
    lanes_per_word = (ends - 1) // 64 - starts // 64 + 1
    query_rows, chunks = ragged_indices(lanes_per_word)
    chunks += starts[query_rows] // 64
    exact = _high_bits_mask(starts[query_rows] - 64 * chunks) & ~_high_bits_mask(
        ends[query_rows] - 64 * chunks
    )

    substituted = deleted = inserted = np.zeros_like(exact)
    for position, query_letters in enumerate(letters[:-1]):
        flat_indices = query_letters[query_rows] * index.shape[2] + chunks
        match_prev, match_curr, match_next = (
            index[position + shift].take(flat_indices) for shift in (-1, 0, 1)
        )
        first_mismatch = exact & ~match_curr
        substituted = substituted & match_curr | first_mismatch
        deleted = deleted & match_prev | first_mismatch
        inserted = (inserted | first_mismatch) & match_next
        exact &= match_curr

    short_mask = short_mask[chunks]
    long_mask = long_mask[chunks]
    long_query_matches = substituted & long_mask | deleted & short_mask
    matches = np.where(is_long[query_rows], long_query_matches, inserted & long_mask)
    lane_offsets = lengths_to_offsets(lanes_per_word)[:-1]
    counts = np.add.reduceat(np.bitwise_count(matches), lane_offsets, dtype=np.int64)
    first_rows = np.where(
        matches > 0,
        64 * chunks + np.bitwise_count(~matches & matches - 1),
        len(is_long),
    )
    return NeighbourMatches(
        counts, np.where(counts > 0, np.minimum.reduceat(first_rows, lane_offsets), -1)
    )


def _high_bits_mask(start_bits: np.ndarray) -> np.ndarray:
    return np.where(
        start_bits < 64, ALL_BITS << start_bits.clip(0, 63).astype(np.uint64), 0
    )
