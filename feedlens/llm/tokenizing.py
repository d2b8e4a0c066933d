"""Tokenize text with the `tokenizers` library, caching the token ids of each distinct word."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from feedlens.llm.batches import RaggedArray, byte_lookup_table, lengths_to_offsets
from feedlens.llm.words import hash_spans

MAX_CACHED_BYTES = 64 * 1024 * 1024
CACHE_SLOTS = 1 << 22
WORDS_PER_TEXT = 64
NO_SPACE, LETTER = 1, 2

# The byte-level encoding of a space, and the words that the pre-tokenizer regex never splits.
SPACE_MARKER = "Ġ"
PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ſΑ-Ρα-ωЀ-џ]+$"


class CachingTokenizer:
    """Equivalent to `Tokenizer.encode(text, add_special_tokens=False)`, but several times faster.

    A byte-level tokenizer encodes each word independently, so texts are split at word boundaries
    and only cache misses are passed to the library. Other tokenizers encode whole texts uncached.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary = tokenizer.get_vocab_size()
        tokens = [
            tokenizer.id_to_token(token_id) or "" for token_id in range(self.vocabulary)
        ]
        self._token_bytes = np.array(list(map(len, tokens)))
        self._by_words = supports_word_caching(tokenizer)
        self._for_plain_words = tokenizer
        if self._by_words and not any(
            SPACE_MARKER in token.lstrip(SPACE_MARKER) for token in tokens
        ):
            # No BPE merge crosses a space, so plain words stay separate without the slow regex.
            self._for_plain_words = Tokenizer(tokenizer.model)
            no_regex_pre_tokenizer = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._for_plain_words.pre_tokenizer = no_regex_pre_tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text produces no ids."""
        if not self._by_words:
            return _encode_uncached(self._tokenizer, texts.fill_null(""))
        if self._words.nbytes + self._ids.nbytes > MAX_CACHED_BYTES:
            self._forget()
        content = RaggedArray.of_texts(texts)
        words, first_word_indices = content.cut(_find_word_boundaries(content))
        words = words.dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = RaggedArray.of_texts(self._ids.take(cache_indices).take(words.indices))
        return RaggedArray(
            ids.values.view(np.int32), ids.offsets[first_word_indices] // 4
        )

    def _forget(self) -> None:
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())
        self._places = np.zeros(CACHE_SLOTS, np.int32)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, inserting any that are missing.

        Each word hashes to two candidate slots for its index. If both are occupied, it evicts
        another word, which is re-encoded on its next lookup.
        """
        content, offsets = RaggedArray.of_texts(words)
        hashes = hash_spans(content, offsets[:-1], offsets[1:])
        slots = (hashes.view(np.uint32) % CACHE_SLOTS).reshape(-1, 2).T
        cache_indices = np.zeros(len(words), np.int32)
        misses = np.arange(len(words))
        for slot in slots:
            cache_indices[misses] = self._places.take(slot[misses])
            misses = misses[
                pc.not_equal(
                    self._words.take(cache_indices[misses]), words.take(misses)
                )
            ]
        cache_indices[misses] = self._add(words.take(misses))
        first_slot, second_slot = slots[:, misses]
        self._places[np.where(self._places[first_slot], second_slot, first_slot)] = (
            cache_indices[misses]
        )
        return cache_indices

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encode words, append them to the cache (plain words first) and return their indices."""
        is_plain = np.asarray(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        cache_indices = np.where(
            is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
        )
        cache_indices += len(self._words) - 1
        ids = map(
            self._ids_of_words,
            (plain_words, other_words),
            (self._for_plain_words, self._tokenizer),
        )
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return cache_indices

    def _ids_of_words(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Return the token ids of each word.

        Per-call overhead dominates, so words are concatenated wherever the tokenizer would split
        them again.
        """
        words = RaggedArray.of_texts(words)
        can_concat = np.concatenate([[False], _find_word_boundaries(words), [False]])[
            words.offsets
        ]
        can_concat[::WORDS_PER_TEXT] = False
        concatenated = RaggedArray(words.values, words.offsets[~can_concat]).to_texts()
        ids = _encode_uncached(tokenizer, concatenated).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )
        return RaggedArray(ids, token_offsets).to_binary()


def supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE with no added token that a word boundary could split."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            token.content.isascii() and not token.content.isalpha()
            for token in added_tokens
        )
        and not any(
            SPLIT_AFTER_CLASSES[byte]
            for token in added_tokens
            for byte in token.content.encode()
        )
    )


def _encode_uncached(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    """Encode one text per call, since the library would run a batch on all executor cores."""
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    ids = [encode([text])[0].ids for text in texts.to_pylist()]
    return RaggedArray.of_lists(pa.array(ids, pa.large_list(pa.int32())))


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that a byte-level pre-tokenizer always splits."""
    split_classes = np.frombuffer(
        texts.values[2:].tobytes().translate(SPLIT_AFTER_CLASSES), np.uint8
    )
    (candidates,) = (split_classes != 0).nonzero()
    is_boundary = np.zeros(max(len(texts.values) - 1, 0), bool)
    is_boundary[1:][candidates] = (
        CHAR_CLASS_TABLE.take(texts.byte_pairs.take(candidates))
        & split_classes.take(candidates)
    ) != 0
    return is_boundary


def _build_char_class_table() -> np.ndarray:
    """Map the two bytes up to a character's end to the class flags it is guaranteed to have."""
    table = np.full((256, 256), NO_SPACE, np.uint8)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        last_two_bytes = (slice(None), *character.encode())[-2:]
        if character.isspace():
            table[last_two_bytes] = 0
        elif character.isalpha() and character <= "\N{CYRILLIC SMALL LETTER DZHE}":
            table[last_two_bytes] |= LETTER
    return table


CHAR_CLASS_TABLE = _build_char_class_table()
# A space or newline after non-whitespace starts a new word, as does punctuation after a letter.
SPLIT_AFTER_CLASSES = (
    NO_SPACE * byte_lookup_table(b" \n") + LETTER * byte_lookup_table(b".,;:!?")
).astype(np.uint8)
