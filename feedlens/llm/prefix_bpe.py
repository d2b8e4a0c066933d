"""Count the BPE tokens in every prefix of a text using dynamic programming.

Truncating a text can change the tokens before the cut, so prefix counts can't be read from the
encoding of the full text. However, a sequence of pieces is a valid encoding if and only if every
adjacent pair is the encoding of its own concatenated text. Among the pieces ending at a given
position, exactly one is therefore compatible with the last piece of the preceding prefix:

    last[end] = that piece        count[end] = count[end - size of that piece] + 1
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from feedlens.llm.batches import RaggedArray
from feedlens.llm.corpus import resolve_tokenizer_path
from feedlens.llm.lattice import Trie
from feedlens.llm.pieces import SPACE_MARK
from feedlens.llm.words import GOLDEN_GAMMA
from feedlens.settings import SettingsError
from feedlens.storage.files import read_bytes

MergeRanks = Mapping[tuple[str, str], int]

NO_MERGE_RANK = np.iinfo(np.int32).max
CACHE_BITS = 20

# One vectorized step costs about as much as this many scalar steps.
WORDS_WORTH_ARRAYS = 32

# Every SentencePiece normalization rule changes something in this text.
NORMALIZATION_PROBE = "A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT} "


class PairCompatibility:
    """Check which pieces can be adjacent in a BPE encoding by replaying their merges.

    `merge_ranks` maps each mergeable pair to its rank; lower ranks merge first. Piece IDs are
    indices into `pieces`, and ID `len(pieces)` represents a fallback byte of an out-of-vocabulary
    character.
    """

    def __init__(self, pieces: Sequence[str], merge_ranks: MergeRanks) -> None:
        self.byte = len(pieces)
        self._pieces = pieces
        self._joins = merge_ranks
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        steps = [(NO_MERGE_RANK, self.byte, self.byte)]
        self._first_steps = np.zeros(self.byte + 1, np.int32)
        self.reachable: dict[str, int] = {}
        for piece, piece_id in piece_ids.items():
            merges = [
                (rank, piece_ids[a], piece_ids[b])
                for rank, a, b in _replay_merges(piece, merge_ranks)
            ]
            if merges[-1] == (NO_MERGE_RANK, piece_id, piece_id):
                self.reachable[piece], self._first_steps[piece_id] = piece_id, len(
                    steps
                )
                steps += merges
        self._ranks, self._left_ends, self._right_ends = np.array(
            steps, np.int32
        ).T.copy()

        encoded_merges = sorted(
            (piece_ids[left] * (self.byte + 1) + piece_ids[right], rank)
            for (left, right), rank in merge_ranks.items()
        )
        self._joined_pairs, self._join_ranks = np.array(
            [(-1, NO_MERGE_RANK), *encoded_merges]
        ).T.copy()

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to exactly those two pieces."""
        keys, (cached_keys, cached_results) = self._pairs(left, right), self._cache
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - CACHE_BITS).view(np.int64)
        results = cached_results[slots]
        misses = np.flatnonzero(cached_keys[slots] != keys)
        if len(misses):
            results[misses] = self._replay(left[misses], right[misses])
            cached_keys[slots[misses]], cached_results[slots[misses]] = (
                keys[misses],
                results[misses],
            )
        return results

    def allows(self, left: int, right: int) -> bool:
        """Check a single pair; the scalar equivalent of `allowed`."""
        if self.byte in (left, right):
            return True
        pair = self._pieces[left], self._pieces[right]
        return (NO_MERGE_RANK, *pair) in _replay_merges("".join(pair), self._joins)

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(1 << CACHE_BITS, -1), np.zeros(1 << CACHE_BITS, bool)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.byte + 1) + right

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that both pieces form before any cross-boundary merge. Ties merge leftmost first."""
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_steps[left]
        right = self._first_steps[right]
        while len(pending):
            boundary_keys = self._pairs(self._right_ends[left], self._left_ends[right])
            nearest = np.searchsorted(self._joined_pairs, boundary_keys, "right") - 1
            boundary_rank = self._join_ranks[
                nearest * (self._joined_pairs[nearest] == boundary_keys)
            ]
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            compatible[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return compatible


class WordCounter:
    """Count the tokens in every prefix of each word, where BPE encodes words independently.

    Merges start from a piece's characters, which `encoding` converts to bytes.
    """

    def __init__(
        self, pieces: Sequence[str], merge_ranks: MergeRanks, encoding: str = "utf-8"
    ) -> None:
        self._neighbours = compatibility = PairCompatibility(pieces, merge_ranks)
        piece_ids = compatibility.reachable
        self._trie = Trie(
            {piece.encode(encoding): piece_id for piece, piece_id in piece_ids.items()}
        )
        self._sizes = np.array([*(len(piece.encode(encoding)) for piece in pieces), 1])
        self._next_shorter = np.full(len(self._sizes), compatibility.byte, np.int32)
        for piece, piece_id in piece_ids.items():
            suffix_ids = (
                piece_ids[piece[i:]]
                for i in range(1, len(piece))
                if piece[i:] in piece_ids
            )
            self._next_shorter[piece_id] = next(suffix_ids, compatibility.byte)

    def rises(self, words: pa.Array) -> RaggedArray:
        """Return each word's per-byte token count deltas, computed once per distinct word."""
        encoded = words.dictionary_encode()
        distinct_deltas = self._rises(RaggedArray.of_texts(encoded.dictionary))
        delta_bytes = RaggedArray.of_texts(
            distinct_deltas.to_binary().take(encoded.indices)
        )
        return RaggedArray(delta_bytes.values.view(np.int32), delta_bytes.offsets // 4)

    def _rises(self, words: RaggedArray) -> RaggedArray:
        """Compute deltas vectorized across words, using a scalar loop for the last few long ones."""
        last_piece = np.full(len(words.values), self._neighbours.byte, np.int32)
        for _, ends, pieces in self._trie.matches(words):
            last_piece[ends - 1] = pieces
        counts = np.ones(len(last_piece), np.int32)
        starts = words.offsets[:-1]
        lengths = words.lengths
        for length in range(2, lengths.max(initial=0) + 1):
            starts = starts[lengths >= length]
            lengths = lengths[lengths >= length]
            if len(starts) < WORDS_WORTH_ARRAYS:
                for span in map(slice, starts, starts + lengths):
                    self._finish(
                        memoryview(last_piece[span]),
                        memoryview(counts[span]),
                        length - 1,
                    )
                break
            positions = starts + (length - 1)
            positions = positions[self._sizes[last_piece[positions]] < length]
            while len(positions):
                pieces = last_piece[positions]
                prev_positions = positions - self._sizes[pieces]
                counts[positions] = counts[prev_positions] + 1
                positions = positions[
                    ~self._neighbours.allowed(last_piece[prev_positions], pieces)
                ]
                last_piece[positions] = self._next_shorter[last_piece[positions]]
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[words.offsets[:-1]] = 1
        return RaggedArray(deltas, words.offsets)

    def _finish(self, last_piece: memoryview, counts: memoryview, start: int) -> None:
        """Apply the same recurrence in place to a single word, from byte offset `start`."""
        sizes = memoryview(self._sizes)
        next_shorter = memoryview(self._next_shorter)
        is_compatible = lru_cache(1 << CACHE_BITS)(self._neighbours.allows)
        for pos in range(start, len(last_piece)):
            piece = last_piece[pos]
            if sizes[piece] <= pos:
                while not is_compatible(last_piece[pos - sizes[piece]], piece):
                    piece = next_shorter[piece]
                last_piece[pos], counts[pos] = piece, counts[pos - sizes[piece]] + 1


class PrefixCounter:
    """Count prefix tokens for a SentencePiece BPE model with byte fallback and no normalization."""

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        ranks = _get_piece_ranks(processor)
        merge_ranks = {
            (piece[:split], piece[split:]): rank
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ranks and piece[split:] in ranks
        }
        self._lead = _get_dummy_prefix(processor)
        self._words = WordCounter(list(ranks), merge_ranks)
        self._separable = np.ones((256, 256), bool)
        for pair in {pair for piece in ranks for pair in pairwise(piece.encode())}:
            self._separable[pair] = False

    @classmethod
    def load(cls, path: str | None = None) -> PrefixCounter:
        """Load a model file, defaulting to the 32k model in TOKENIZER_DIR."""
        return cls(read_bytes(path or resolve_tokenizer_path("piece_bpe_32k.model")))

    def tables(self, texts: pa.Array) -> RaggedArray:
        """Return the token counts of each text's first 0, 1, 2, ... code points.

        Null is treated as empty. No piece spans a word boundary, so each distinct word is
        processed only once.
        """
        spaced_texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        text_bytes = RaggedArray.of_texts(
            pc.binary_join_element_wise(" ", spaced_texts, "")
        )
        starts = text_bytes.offsets[:-1]
        is_boundary = self._separable.take(text_bytes.byte_pairs)
        if not self._lead:
            is_boundary[starts[starts < len(is_boundary)]] = True
        counts = np.cumsum(
            self._words.rises(text_bytes.cut(is_boundary)[0]).values, dtype=np.int32
        )

        # The space prepended to each text is a placeholder for its empty prefix.
        counts -= np.repeat(counts[starts] - len(self._lead), text_bytes.lengths)
        counts[starts] = 0
        is_char_end = np.append(text_bytes.values[1:] & 0xC0 != 0x80, True)
        is_char_end[starts] = True
        return RaggedArray(counts, text_bytes.offsets).where(is_char_end[: len(counts)])


def _replay_merges(
    text: str, merge_ranks: MergeRanks
) -> Iterator[tuple[int, str, str]]:
    """Yield (rank, first symbol, last symbol) before each merge, then once with NO_MERGE_RANK."""
    symbols = list(text)
    while True:
        pair_ranks = (
            merge_ranks.get(pair, NO_MERGE_RANK) for pair in pairwise(symbols)
        )
        pos, rank = min(
            enumerate(pair_ranks),
            key=lambda merge: merge[1],
            default=(0, NO_MERGE_RANK),
        )
        yield rank, symbols[0], symbols[-1]
        if rank == NO_MERGE_RANK:
            return
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _get_piece_ranks(processor: SentencePieceProcessor) -> dict[str, int]:
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = range(processor.get_piece_size())
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(processor.get_score(normal_ids))
    pieces = [
        piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(normal_ids)
    ]
    covers_alphabet = set("".join(pieces)) <= set(pieces) and " " in pieces
    if (
        (scores % 1).any()
        or not covers_alphabet
        or not any(map(processor.is_byte, ids))
    ):
        raise SettingsError("prefix counts need a BPE model with byte fallback")
    return dict(zip(pieces, np.unique(-scores, return_inverse=True)[1].tolist()))


def _get_dummy_prefix(processor: SentencePieceProcessor) -> str:
    normalized = processor.normalize(NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
    prefix = normalized.removesuffix(NORMALIZATION_PROBE)
    if prefix not in ("", " "):
        raise SettingsError("prefix counts need a model that doesn't normalise texts")
    return prefix
