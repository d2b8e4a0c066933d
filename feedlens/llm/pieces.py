"""N-best SentencePiece encoding and decoding.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices,
and each distinct word in a batch is segmented once. The N best paths can only differ from the best
path in the N - 1 words with the smallest score gap to their second-best segmentation, so the A*
search for a text is restricted to those words.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from feedlens.llm.batches import (
    RaggedArray,
    ragged_indices,
    map_chunks,
    lengths_to_offsets,
)
from feedlens.llm.corpus import read_corpus, resolve_tokenizer_path
from feedlens.llm.lattice import Lattice, Trie
from feedlens.settings import SettingsError
from feedlens.storage.files import read_bytes

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10
SCORE_SCALE = 1 << 20

N_BEST = 3


class PieceModel:
    """A tokenizer built from the vocabulary of a SentencePiece model file.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so the ranks
    are converted to probabilities using Zipf's law. The best path may then differ from the result
    of greedy merging, but its ids come from the same vocabulary and decode to the same text.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        piece_bytes = [_piece_to_bytes(processor, piece_id) for piece_id in ids]
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        vocab = {
            piece_bytes[i]: i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self._trie = Trie(vocab)
        self._byte_ids = np.array(
            sorted(filter(processor.is_byte, ids), key=piece_bytes.__getitem__)
        )
        self._prefix = (
            processor.normalize("a").removesuffix("a").replace(SPACE_MARK, " ")
        )

        log_probs = _to_log_probabilities(
            np.array(processor.get_score(list(vocab.values())))
        )
        scores = np.full(len(ids), log_probs.min() - UNKNOWN_PENALTY)
        scores[list(vocab.values())] = log_probs
        self.scores = np.round(scores * SCORE_SCALE).astype(np.int64)

        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in vocab for pair in pairwise(piece)}:
            self._separable[pair] = False

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to the 32k model in TOKENIZER_DIR."""
        return cls(read_bytes(path or resolve_tokenizer_path("piece_bpe_32k.model")))

    def encode(
        self, texts: pa.Array, n_best: int
    ) -> tuple[pa.Array, pa.Array, list[list[float]]]:
        """Return each text's best id sequence, the next best sequences, and all their scores."""
        text_bytes = RaggedArray.of_texts(
            pa.array(map(self._normalized, texts.to_pylist()), pa.string())
        )
        words, text_offsets = text_bytes.cut(
            self._separable.take(text_bytes.byte_pairs)
        )
        words = words.dictionary_encode()
        lattice = self._lattice(RaggedArray.of_texts(words.dictionary))
        words = words.indices.to_numpy()
        best_paths = RaggedArray.of_texts(lattice.best_paths.to_binary().take(words))
        ids = best_paths.values.view(np.int32)
        word_offsets = best_paths.offsets // 4
        score_gaps = lattice.detours[words]
        cumulative_scores = lengths_to_offsets(lattice.scores[words])

        alt_segments, scores = [], []
        for start, end in pairwise(text_offsets.tolist()):
            losses = [0]
            alt_indices = start + np.sort(
                np.argsort(score_gaps[start:end], kind="stable")[: n_best - 1]
            )
            paths = lattice.ranked_paths(words[alt_indices]) if len(alt_indices) else ()
            fixed_bounds = (
                word_offsets[[start, *alt_indices + 1]],
                word_offsets[[*alt_indices, end]],
            )
            for loss, word_paths in islice(paths, 1, n_best):
                parts = zip(map(slice, *fixed_bounds), [*word_paths, []])
                alt_segments.append(
                    [
                        part
                        for fixed, path in parts
                        for part in (ids[fixed], np.int32(path))
                    ]
                )
                losses.append(loss)
            best_score = int(cumulative_scores[end] - cumulative_scores[start])
            scores.append([(best_score - loss) / SCORE_SCALE for loss in losses])

        sequences = pa.array(map(np.concatenate, alt_segments), pa.list_(pa.int32()))
        alternatives = RaggedArray(
            sequences, lengths_to_offsets([len(row) - 1 for row in scores])
        )
        return (
            RaggedArray(ids, word_offsets[text_offsets]).to_lists(),
            alternatives.to_lists(),
            scores,
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids, offsets = RaggedArray.of_lists(sequences)
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        ids = np.where(in_vocab, ids, self._processor.unk_id()).astype(np.int32)
        pieces = RaggedArray.of_texts(self._spellings.take(ids))
        joined = (
            RaggedArray(pieces.values, pieces.offsets[offsets]).to_binary().to_pylist()
        )
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix) for text in joined
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(sequences.is_null()))

    def _normalized(self, text: str | None) -> str:
        """Normalize a text, preserving literal SPACE_MARKs if the model leaves it unchanged."""
        if not text:
            return ""
        normalized = self._processor.normalize(text)
        prefixed = self._prefix + text
        is_unchanged = normalized == prefixed.replace(" ", SPACE_MARK)
        return prefixed if is_unchanged else normalized.replace(SPACE_MARK, " ")

    def _lattice(self, words: RaggedArray) -> Lattice:
        """Build the segmentation lattice of `words`.

        Out-of-vocabulary characters use byte fallback if available, otherwise the unknown piece.
        """
        starts, ends, ids = map(np.concatenate, zip(*self._trie.matches(words)))
        char_starts = np.flatnonzero(words.values & 0xC0 != 0x80)
        oov_lengths = np.zeros(len(words.values), np.intp)
        oov_lengths[char_starts] = np.diff(char_starts, append=len(words.values))
        oov_lengths[starts[ends - starts == oov_lengths[starts]]] = 0
        oov_starts = np.flatnonzero(oov_lengths)
        if len(self._byte_ids):
            char_indices, byte_offsets = ragged_indices(oov_lengths[oov_starts])
            oov_starts = oov_starts[char_indices] + byte_offsets
            fallback_edges = (
                oov_starts,
                oov_starts + 1,
                self._byte_ids[words.values[oov_starts]],
            )
        else:
            unk_ids = np.full_like(oov_starts, self._processor.unk_id())
            fallback_edges = oov_starts, oov_starts + oov_lengths[oov_starts], unk_ids
        starts, ends, ids = map(
            np.concatenate, zip(fallback_edges, (starts, ends, ids))
        )
        return Lattice(words, starts, ends, ids.astype(np.int32), self.scores)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    n_best: int = N_BEST,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns of each row and the `n_best` segmentations of its `text`.

    `n_pieces` and `ids` describe the best segmentation, `alternatives` holds the others, and
    `scores` covers all of them, best first. `round_trip` is true if `ids` decode to the original
    text, which only fails if the model normalizes the text or can't represent it.

    A text with fewer than `n_best` segmentations returns all of them, and a null or empty text
    returns only the empty one. Ties favor the path with longer pieces towards the end. Duplicate
    rows are preserved, output columns replace `keep` columns of the same name, and empty input
    returns no rows. Long texts are not truncated.
    """
    if n_best < 1:
        raise SettingsError(f"n_best must be at least 1, not {n_best}")

    def encode_batch(texts: pa.Array) -> list:
        ids, alternatives, scores = model.encode(texts, n_best)
        round_trip = pc.equal(model.decode(ids), texts.fill_null(""))
        return [ids.value_lengths(), ids, alternatives, scores, round_trip]

    schema = (
        "n_pieces long, ids array<int>, alternatives array<array<int>>, scores array<double>, "
        "round_trip boolean"
    )
    return map_chunks(docs, keep, encode_batch, schema)


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns of each row and the `text` decoded from its `ids`.

    A null `ids` array decodes to null. Control ids produce no text, and null or out-of-range ids
    within an array are treated as the unknown piece.
    """
    return map_chunks(
        encoded_df, keep, lambda ids: [model.decode(ids)], "text string", ["ids"]
    )


def run_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with their N-best segmentations and check that they round-trip."""
    return encode_pieces(read_corpus(spark, data_dir, "documents"), PieceModel.load())


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_unknown(piece_id):
        return UNKNOWN_TEXT.encode()
    return (
        b""
        if processor.is_control(piece_id)
        else piece.replace(SPACE_MARK, " ").encode()
    )


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert all-integer scores (BPE ranks) to Zipf log-probabilities; return others unchanged."""
    if (scores % 1).any():
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    return -np.log(ranks * (1 / ranks).sum())
