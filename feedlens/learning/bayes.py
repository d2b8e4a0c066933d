"""Naive Bayes text classification, implemented with joins and aggregations.

Documents are stored as one row per word and the vocabulary as a DataFrame, so neither a skewed
feed holding a third of all titles nor the full vocabulary has to fit on a single node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    log,
)

from feedlens.functions.arrays import argmax
from feedlens.functions.text import words
from feedlens.storage.scratch import materialize_with_metrics

# Evidence is stored in fixed point (thousandths of a nat), so that sums are order-independent.
EVIDENCE_SCALE = 1000

# Additive smoothing: a class-neutral pseudocount added to every word.
SMOOTHING_COUNT = 2.0


def explode_distinct_words(text_col: str) -> Column:
    """Explode a text column into one row per distinct `word`."""
    return explode(array_distinct(words(text_col))).alias("word")


def compute_word_evidence(labelled_words: DataFrame, num_classes: int) -> DataFrame:
    """Aggregate (`word`, `class`) rows into per-word `counts` and `evidence`, indexed by class.

    Evidence is the scaled log of the smoothed lift, P(class | word) / P(class).
    """
    counts = array(*(count_if(col("class") == i) for i in range(num_classes)))
    word_counts, totals = materialize_with_metrics(
        labelled_words.groupBy("word").agg(
            counts.alias("counts"), count("*").alias("seen")
        ),
        **{f"class_{i}": F.sum(col("counts")[i]) for i in range(num_classes)},
    )
    class_sizes = [(totals[f"class_{i}"] or 0) + 1 for i in range(num_classes)]
    smoothed_count = col("seen") + SMOOTHING_COUNT
    lifts = (
        (col("counts")[i] * (sum(class_sizes) / size) + SMOOTHING_COUNT)
        / smoothed_count
        for i, size in enumerate(class_sizes)
    )
    evidence = array(*((EVIDENCE_SCALE * log(lift)).cast("long") for lift in lifts))
    return word_counts.select("word", "counts", evidence.alias("evidence"))


def predict_class(
    document_words: DataFrame,
    keys: Sequence[str],
    vocabulary: DataFrame,
    priors: Sequence[int],
) -> DataFrame:
    """Return `keys` and the predicted `class` for each document with an in-vocabulary word."""
    scores = [F.sum(col("evidence")[i]) + prior for i, prior in enumerate(priors)]
    matched_words = document_words.join(vocabulary.select("word", "evidence"), "word")
    return matched_words.groupBy(*keys).agg(argmax(scores).alias("class"))
