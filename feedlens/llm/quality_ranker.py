"""Learn a document quality score from pairwise preferences with a Bradley-Terry model.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of their difference in strength. Preferences only
define a ranking, so the cutoff between good and bad is set at a quantile of all strengths.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    sequence,
    try_mod,
    when,
    xxhash64,
    zip_with,
)

from feedlens.llm.batches import RaggedArray, byte_lookup_table, map_chunks
from feedlens.llm.corpus import balanced_sample, in_fold, read_corpus
from feedlens.llm.fitting import fit_logistic
from feedlens.llm.words import shingles, hash_words
from feedlens.operators.groups import GroupSpec
from feedlens.storage.scratch import materialize

SCORE_THRESHOLD = 0.3

# The fraction of a text in each byte class is a feature. Unlisted bytes form one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    range(128, 256),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"#$%&*",
    b"|<>{}[]\\",
    b"\"'()-",
)
CLASS_OF_BYTE = sum(
    class_id * byte_lookup_table(members)
    for class_id, members in enumerate(BYTE_CLASSES, 1)
)

PAIRS_PER_DOCUMENT = 4
# Histogram bin width in asinh(strength), which gives a few thousand bins for any corpus.
BIN_WIDTH = 1 / 1024


@dataclass(frozen=True)
class Ranker:
    """Feature weights and an offset that is subtracted to center strengths around zero."""

    weights: tuple[float, ...]
    offset: float

    def strength(self, features: Column | str) -> Column:
        """Compute each document's strength from its feature vector."""
        weights = lit(list(self.weights))
        terms = zip_with(features, weights, lambda value, weight: value * weight)
        return aggregate(terms, lit(-self.offset), lambda acc, term: acc + term)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text from byte class ratios, duplicate ratios and log lengths."""
    text_bytes = RaggedArray.of_texts(texts)
    words = hash_words(texts)
    lines = hash_words(texts, ~byte_lookup_table(b"\n"))
    num_classes = len(BYTE_CLASSES) + 1
    flat_indices = text_bytes.rows * num_classes + CLASS_OF_BYTE.take(text_bytes.values)
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * num_classes
    ).reshape(-1, num_classes)

    ratios = [*class_counts.T / np.maximum(text_bytes.lengths, 1)]
    for hashes in (words, shingles(words, 3), lines):
        ratios.append(
            (hashes.lengths - hashes.distinct().lengths) / np.maximum(hashes.lengths, 1)
        )
    length_stats = (
        words.lengths,
        text_bytes.lengths / np.maximum(words.lengths, 1),
        words.lengths / np.maximum(lines.lengths, 1),
    )
    return np.column_stack([*np.sqrt(ratios), *np.log1p(length_stats)]).astype(
        np.float32
    )


def document_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `features` of the full `text` for every row."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        matrix = text_features(texts)
        return [
            RaggedArray(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            ).to_lists()
        ]

    return map_chunks(docs, ["doc_id"], extract_features, "features array<float>")


def build_preference_pairs(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Build up to roughly `max_pairs` (`winner`, `loser`) rows from binary `quality` labels.

    Each document in a bounded sample is paired with a few documents of the opposite label.
    """
    sample_df = balanced_sample(labels, "quality", max_pairs // PAIRS_PER_DOCUMENT)
    by_label = GroupSpec(("quality",), sliced=True)
    numbered_df = materialize(
        by_label.numbered(sample_df, [xxhash64("doc_id"), "doc_id"], "seat")
    )
    is_good = col("quality") == 1
    num_bad, num_good = numbered_df.agg(count_if(~is_good), count_if(is_good)).first()

    exploded_df = numbered_df.withColumn(
        "turn", explode(sequence(lit(0), lit(PAIRS_PER_DOCUMENT - 1)))
    )
    num_opposite = when(is_good, num_bad).otherwise(num_good)
    partners_df = exploded_df.select(
        col("doc_id").alias("visitor"),
        (1 - col("quality")).alias("quality"),
        (
            try_mod((col("seat") - 1) * PAIRS_PER_DOCUMENT + col("turn"), num_opposite)
            + 1
        ).alias("seat"),
    )
    pair = when(is_good, array("doc_id", "visitor")).otherwise(
        array("visitor", "doc_id")
    )
    joined_df = numbered_df.join(partners_df, ["quality", "seat"])
    return joined_df.select(pair[0].alias("winner"), pair[1].alias("loser")).distinct()


def fit_ranker(
    features: DataFrame, preferences: DataFrame, max_pairs: int, penalty: float = 1.0
) -> Ranker:
    """Fit a ranker on at most `max_pairs` rows of `preferences` (winner, loser), sampled by hash.

    Pairs with an unknown ID are ignored. With no pairs, all documents get the same strength.
    """
    pairs_df = preferences.select("winner", "loser")
    pairs_df = materialize(
        pairs_df.orderBy(xxhash64(*pairs_df.columns), "winner").limit(max_pairs)
    )
    ids_df = pairs_df.select(explode(array("winner", "loser")).alias("doc_id"))
    lookup_df = (
        features.join(ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("features"))
    )
    pair_features = pairs_df.join(lookup_df.toDF("winner", "won"), "winner")
    pair_features = pair_features.join(
        lookup_df.toDF("loser", "lost"), "loser"
    ).toArrow()
    pair_features = pair_features.sort_by(
        [("winner", "ascending"), ("loser", "ascending")]
    )

    num_features = text_features(pa.array([""])).shape[1]
    x_winner, x_loser = (
        RaggedArray.of_lists(pair_features[column].combine_chunks())
        .values.reshape(-1, num_features)
        .astype(float)
        for column in ("won", "lost")
    )
    num_pairs = max(len(pair_features), 1)
    scale = np.sqrt(((x_winner - x_loser) ** 2).sum(axis=0) / num_pairs) + 0.01
    weights = (
        fit_logistic((x_winner - x_loser) / scale, np.ones(len(x_winner)), penalty)
        / scale
    )
    return Ranker(
        tuple(weights.tolist()),
        float(((x_winner + x_loser) @ weights).sum() / (2 * num_pairs)),
    )


def select_strength_cutoff(
    strengths: DataFrame, labels: DataFrame, quantile: float | None = None
) -> tuple[float, float]:
    """Return the strength at a quantile of all documents and the fraction of documents below it.

    If `quantile` is omitted, use the cutoff that misclassifies the fewest `labels`, breaking ties
    by taking the middle one. Equal strengths always fall on the same side of the cutoff.
    """
    bin_col = floor(asinh("strength") / BIN_WIDTH).alias("bin")
    count_exprs = (
        count("*"),
        count_if(col("quality") == 1),
        count_if(col("quality") == 0),
    )
    histogram = (
        strengths.join(labels, "doc_id", "left")
        .groupBy(bin_col)
        .agg(*count_exprs)
        .collect()
    )
    if not histogram:
        return 0.0, 0.0
    bins, *bin_counts = np.array(sorted(histogram)).T
    total_below, good_below, bad_below = (
        np.append(0, np.cumsum(column)) for column in bin_counts
    )
    edges = (np.append(bins[0] - 2, bins) + 1 + np.append(bins, bins[-1] + 2)) / 2
    cutoffs = np.sinh(edges * BIN_WIDTH)
    fractions_below = total_below / total_below[-1]

    loss = (
        good_below - bad_below
        if quantile is None
        else np.abs(fractions_below - quantile)
    )
    candidates = np.flatnonzero(loss == loss.min())
    best_index = candidates[
        np.abs(cutoffs[candidates] - cutoffs[candidates[[0, -1]]].mean()).argmin()
    ]
    return float(cutoffs[best_index]), float(fractions_below[best_index])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_pairs: int = 100_000,
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted`, `strength` and the cutoff's `quantile` for each row.

    The ranker is fitted on at most `max_pairs` pairs from `labels` (doc_id, quality 0 or 1). The
    score increases with strength from 0 to 1 and equals 0.3 at the cutoff. `predicted` is 1 at or
    above the cutoff.

    Null text is treated as empty. Null labels and labels for unknown IDs are ignored, and an ID
    with multiple labels uses the lowest. Unless both classes are present, all rows tie; they are
    then accepted unless every label is 0. Duplicate rows are preserved, extra columns are ignored,
    and empty input returns no rows.
    """
    features_df = materialize(document_features(docs))
    valid_labels_df = labels.where("quality in (0, 1)").join(
        features_df, "doc_id", "left_semi"
    )
    doc_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    ranker = fit_ranker(
        features_df, build_preference_pairs(doc_labels_df, max_pairs), max_pairs
    )

    strengths_df = features_df.select(
        "doc_id", ranker.strength("features").alias("strength")
    )
    cutoff, fraction_below = select_strength_cutoff(
        strengths_df, doc_labels_df, quantile
    )
    odds_against = exp(cutoff - col("strength") + log(1 / SCORE_THRESHOLD - 1))
    scored_df = strengths_df.withColumn("score", 1 / (1 + odds_against))
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    actual_quantile = lit(fraction_below).alias("quantile")
    return scored_df.select("doc_id", "score", predicted, "strength", actual_quantile)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score all documents."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold(0, 5)
    scores_df = score_quality(docs, labels.where(~is_held_out))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )
