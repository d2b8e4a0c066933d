"""Language identification with a byte-level recurrent network.

Texts are split into overlapping windows, so the cost per byte is independent of text length.
Each byte is labeled in exactly one window, which includes context on both sides. A document's
language probabilities are the mean over its letter bytes.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from feedlens.llm.batches import RaggedArray, ragged_indices, map_chunks
from feedlens.llm.corpus import balanced_sample, in_fold, read_corpus
from feedlens.llm.gru import GruNetwork, train
from feedlens.llm.words import GOLDEN_GAMMA, LETTER, LOWERCASE_TABLE, mix64

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW_BYTES = 160
MARGIN_BYTES = 8
WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training uses the full text of at most `max_documents` labeled documents."""

    max_documents: int = 20_000
    hidden: int = 16
    steps: int = 300
    batch_windows: int = 64
    window_bytes: int = 40
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are absent if there was no labeled data."""

    languages: tuple[str, ...]
    network: GruNetwork | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled language probabilities, with one row per text."""
        text_bytes = RaggedArray.of_texts(texts)
        pooled = np.zeros((len(texts), len(self.languages)))
        all_rows, window_indices = ragged_indices(
            -(-text_bytes.lengths // WINDOW_BYTES)
        )
        for batch_start in range(0, len(all_rows), WINDOW_BATCH_SIZE):
            rows = all_rows[batch_start : batch_start + WINDOW_BATCH_SIZE]
            starts = (
                window_indices[batch_start : batch_start + WINDOW_BATCH_SIZE]
                * WINDOW_BYTES
                - MARGIN_BYTES
            )
            windows = _extract_windows(
                text_bytes, rows, starts, WINDOW_BYTES + 2 * MARGIN_BYTES
            )
            byte_probs = self.network.label(windows, MARGIN_BYTES)
            byte_probs *= LETTER.astype(np.float32).take(
                windows[MARGIN_BYTES:-MARGIN_BYTES, None]
            )
            np.add.at(pooled, rows, byte_probs.sum(axis=0).T)
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability, breaking ties by name."""
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            has_letters = pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(
                False
            )
            probs[np.asarray(has_letters), 1:] = self.probabilities(
                texts.filter(has_letters)
            )
        labels = pa.array([UNDETERMINED, *self.languages])
        return labels.take(probs.argmax(axis=1)), probs.max(axis=1)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Executors sample training windows around letters from anywhere in each sampled text.
    """
    sample = balanced_sample(
        docs.select("doc_id", "text", "lang"), "lang", config.max_documents
    )
    windows_per_text = ceil(
        2 * config.steps * config.batch_windows / max(sample.count(), 1)
    )

    def sample_chunk(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
        return [
            _sample_windows(
                texts, seeds.to_numpy(), windows_per_text, config.window_bytes
            )
        ]

    valid_df = sample.where(col("text").rlike(LETTER_PATTERN)).withColumn(
        "seed", xxhash64("text")
    )
    windows_df = map_chunks(
        valid_df, ["seed", "lang"], sample_chunk, "windows binary", ["text", "seed"]
    )
    examples = (
        windows_df.distinct()
        .orderBy("seed", "lang")
        .limit(config.max_documents)
        .toArrow()
    )
    if not len(examples):
        return LanguageModel((), None)

    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows = RaggedArray.of_texts(examples["windows"].combine_chunks()).values
    rng = np.random.default_rng(config.seed)
    initial_network = GruNetwork.random(256, config.hidden, len(languages), rng)
    batches = _iter_training_batches(
        windows.reshape(len(labels), windows_per_text, -1), labels, config, rng
    )
    learning_rates = np.linspace(config.learning_rate, 0, config.steps, endpoint=False)
    return LanguageModel(
        tuple(languages), train(initial_network, batches, learning_rates.tolist())
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_columns`, `lang_pred` and `score` for each row, predicted from the full `text`.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model had
    no training data. Long texts are not truncated, and ties go to the first language by name.
    Duplicate rows are preserved, output columns replace kept columns of the same name, and empty
    input returns no rows.
    """
    return map_chunks(
        docs, keep_columns, model.predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: any) with a score of at least `min_score`.

    All columns are preserved, except that a null `lang` is filled with the prediction.
    """
    packed_df = docs.select(struct("*").alias("row"), "text")
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = col("lang_pred").isin(sorted(allowed_languages)) & (
        col("score") >= min_score
    )
    row_with_lang = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    filtered_df = identify_languages(packed_df, model, ["row"]).where(is_accepted)
    return filtered_df.select(row_with_lang.alias("row")).select("row.*")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model, ["doc_id", "held_out"])


def _extract_windows(
    text_bytes: RaggedArray, rows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return bytes of shape (position, window), with A-Z lowercased and zero padding at the ends."""
    text_starts = text_bytes.offsets[rows]
    text_ends = text_bytes.offsets[rows + 1]
    positions = text_starts + starts + np.arange(length)[:, None]
    in_bounds = (positions >= text_starts) & (positions < text_ends)
    return (
        LOWERCASE_TABLE.take(text_bytes.values.take(positions, mode="clip")) * in_bounds
    )


def _sample_windows(
    texts: pa.Array, seeds: np.ndarray, num_windows: int, length: int
) -> pa.Array:
    """Return `num_windows` concatenated windows per text, around letters sampled using its seed."""
    text_bytes = RaggedArray.of_texts(texts)
    letter_positions = np.flatnonzero(LETTER.take(text_bytes.values))
    letter_offsets = np.searchsorted(letter_positions, text_bytes.offsets)
    rows, window_indices = ragged_indices(np.full(len(texts), num_windows))
    hashes = mix64(
        seeds.view(np.uint64)[rows] + window_indices.astype(np.uint64) * GOLDEN_GAMMA
    )
    letter_draws, shifts = np.divmod((hashes >> 1).astype(np.int64), length)
    starts = (
        letter_positions[
            letter_offsets[rows] + letter_draws % np.diff(letter_offsets)[rows]
        ]
        - text_bytes.offsets[rows]
        - shifts
    )
    starts = starts.clip(
        -MARGIN_BYTES, np.maximum(text_bytes.lengths[rows] - length, 0)
    )
    windows = _extract_windows(text_bytes, rows, starts, length).T.ravel()
    return RaggedArray(
        windows, np.arange(len(texts) + 1) * num_windows * length
    ).to_binary()


def _iter_training_batches(
    sampled_windows: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, with each letter labeled with its document's language."""
    language_ids = np.arange(labels.max() + 1)[:, None]
    while True:
        rows, window_indices = rng.integers(
            sampled_windows.shape[:2], size=(config.batch_windows, 2)
        ).T
        windows = sampled_windows[rows, window_indices].T
        targets = (LETTER[windows][:, None] & (labels[rows] == language_ids)).astype(
            np.float32
        )
        yield windows, targets / max(targets.sum(), 1)
