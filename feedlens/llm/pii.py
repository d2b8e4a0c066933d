"""Detection and redaction of personally identifiable information (PII).

Strict patterns produce base spans, which are always reported. High-recall generators produce many
more candidates, which may overlap: obfuscated addresses, national phone numbers, mistyped card
numbers and keys. Boosted trees score each candidate on its format and context, and it is accepted
if its calibrated probability reaches the threshold for its kind.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    split,
    transform,
    xxhash64,
)

from feedlens.llm.batches import RaggedArray, map_chunks
from feedlens.llm.corpus import bound, named, read_corpus, hash_uniform
from feedlens.llm.fitting import (
    Tree,
    predict_margins,
    fit_boosted_trees,
    fit_logistic,
    sigmoid,
)
from feedlens.llm.pii_examples import EXAMPLE_WORDS, generate_synthetic_examples
from feedlens.llm.pii_features import candidate_features
from feedlens.llm.pii_patterns import (
    COMBINED_PREFILTER,
    BASE_KINDS,
    BASE_PREFILTER,
    KINDS,
    Span,
    base_spans,
    candidates,
    find_matching_rows,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
CANDIDATE_BATCH_SIZE = 20_000
THRESHOLDS = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a `PiiDetector`.

    Training uses at most `max_examples` texts, with every third held out for calibration. Each
    kind's threshold minimizes false positives plus `miss_cost` times false negatives.
    """

    max_examples: int = 6000
    trees: int = 80
    depth: int = 5
    learning_rate: float = 0.3
    miss_cost: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier with Platt scaling (slope, intercept) and a threshold per kind."""

    trees: tuple[Tree, ...]
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return each text's base spans, and all of its spans sorted by kind and start offset."""
        rows = find_matching_rows(texts, COMBINED_PREFILTER)
        prefiltered = texts.take(rows)
        strings = prefiltered.to_pylist()
        all_candidates = candidates(prefiltered)
        accepted = defaultdict(list)
        for offset in range(0, len(all_candidates.rows), CANDIDATE_BATCH_SIZE):
            batch = all_candidates.part(slice(offset, offset + CANDIDATE_BATCH_SIZE))
            thresholds = np.array([self.thresholds[kind] for kind in KINDS])[
                batch.kinds
            ]
            probabilities = self.chances(candidate_features(strings, batch))
            for i, span in batch.part(probabilities >= thresholds).spans():
                accepted[i].append(span)

        strict_matches = {
            i: base_spans(strings[i])
            for i in find_matching_rows(prefiltered, BASE_PREFILTER)
        }
        base_by_row = [[]] * len(texts)
        spans_by_row = [[]] * len(texts)
        for i in strict_matches.keys() | accepted.keys():
            base_by_row[rows[i]] = strict_spans = strict_matches.get(i, [])
            spans_by_row[rows[i]] = _merge_spans(
                strict_spans, accepted[i], len(strings[i])
            )
        return base_by_row, spans_by_row

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each row, scoring duplicate rows only once."""
        num_rows, num_features = features.shape
        rows = RaggedArray(features.ravel(), np.arange(num_rows + 1) * num_features)
        encoded = rows.to_binary().dictionary_encode()
        distinct = (
            RaggedArray.of_texts(encoded.dictionary)
            .values.view(features.dtype)
            .reshape(-1, num_features)
        )
        margins = predict_margins(self.trees, distinct)[encoded.indices.to_numpy()]
        return sigmoid(np.polyval(self.calibration, margins))

    def redact(self, texts: pa.Array) -> list[str | None]:
        """Replace each span with its kind in brackets, merging overlapping spans."""
        return list(map(_redact_spans, texts.to_pylist(), self.find(texts)[1]))


def fit_detector(
    examples: Iterable[tuple[str, Sequence[Span]]],
    config: TrainingConfig = TrainingConfig(),
) -> PiiDetector:
    """Train a detector on texts and their ground-truth spans.

    Candidates that lie inside a true span without matching it exactly are excluded from training.
    """
    examples = list(islice(examples, config.max_examples))
    texts = [text for text, _ in examples]
    samples = candidates(pa.array(texts, pa.string()))
    labels = np.array(
        [_label_candidate(span, examples[row][1]) for row, span in samples.spans()],
        float,
    )
    samples, labels = samples.part(~np.isnan(labels)), labels[~np.isnan(labels)]
    if not len(labels):
        raise ValueError("the examples hold nothing that could be personal data")
    holdout = samples.rows % 3 == 0
    kinds = samples.kinds
    features = candidate_features(texts, samples)
    trees = fit_boosted_trees(
        features[~holdout],
        labels[~holdout],
        config.trees,
        config.depth,
        config.learning_rate,
    )

    margins = np.vander(predict_margins(trees, features[holdout]), 2)
    # Platt's label smoothing keeps the slope finite when the trees separate the classes perfectly.
    smoothed_labels = (labels[holdout] * holdout.sum() + 1) / (holdout.sum() + 2)
    calibration = fit_logistic(margins, smoothed_labels, penalty=0.01)
    predictions = sigmoid(margins @ calibration) >= THRESHOLDS[:, None]
    costs = np.where(labels[holdout], config.miss_cost * ~predictions, predictions)
    # Break ties by distance to the threshold that is optimal under perfect calibration.
    distance_to_optimal = np.abs(THRESHOLDS - 1 / (1 + config.miss_cost))
    costs_by_kind = (
        costs[:, kinds[holdout] == i].sum(axis=1) for i in range(len(KINDS))
    )
    best_indices = [
        np.lexsort([distance_to_optimal, cost])[0] for cost in costs_by_kind
    ]
    thresholds = dict(zip(KINDS, THRESHOLDS[best_indices].tolist()))
    return PiiDetector(trees, tuple(calibration), thresholds)


def fit_on_corpus(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PiiDetector:
    """Train a detector without annotations by injecting synthetic PII among words from `docs`.

    About `max_examples` documents are sampled. Each supplies one passage of words drawn from
    across its text.
    """

    def sample_words(words: Column) -> Column:
        positions = sequence(lit(1), lit(EXAMPLE_WORDS))
        return transform(
            positions, lambda n: words[pmod(F.hash("doc_id", n), size(words))]
        )

    sample_df = docs.where(hash_uniform("doc_id") * docs.count() < config.max_examples)
    passage = array_join(bound(split("text", r"\s+"), sample_words), " ")
    passages_df = sample_df.select(passage.alias("text")).dropna().distinct()
    passages = (
        passages_df.orderBy(xxhash64("text")).limit(config.max_examples).toArrow()
    )
    examples = generate_synthetic_examples(
        passages["text"].to_pylist(), config.max_examples, config.seed
    )
    return fit_detector(examples, config)


def detect_pii(
    docs: DataFrame, detector: PiiDetector, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns of each row, plus the `base_spans` and all `spans` in its `text`.

    When accepted candidates overlap, the longer takes precedence, and a shorter one is only
    reported if it covers additional characters. Null texts have no spans, and long texts are not
    truncated. Duplicate rows are preserved, output columns replace `keep` columns of the same name,
    and empty input returns no rows.
    """
    return map_chunks(
        docs, keep, detector.find, f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace all PII spans in `text` with placeholders such as [EMAIL]. Nulls are preserved."""
    redacted_df = map_chunks(
        docs, docs.columns, lambda texts: [detector.redact(texts)], "text string"
    )
    return redacted_df.select(*map(named, docs.columns))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and checksum the base spans of every document, and list all its spans."""
    docs = read_corpus(spark, data_dir, "documents")
    return detect_pii(docs, fit_on_corpus(docs)).select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(_listed("base_spans"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def _label_candidate(span: Span, true_spans: Sequence[Span]) -> bool | None:
    is_contained = any(
        other.start <= span.start and span.end <= other.end for other in true_spans
    )
    return span in true_spans or (None if is_contained else False)


def _count(kind: str) -> Column:
    return size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))
    )
    return array_join(formatted, ",")


def _merge_spans(
    strict_spans: list[Span], accepted: list[Span], text_length: int
) -> list[Span]:
    covered, spans = np.zeros(text_length, bool), []
    longest_first = sorted(accepted, key=lambda span: span.start - span.end)
    for i, span in enumerate([*strict_spans, *longest_first]):
        if i < len(strict_spans) or not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            spans.append(span)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span))


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
