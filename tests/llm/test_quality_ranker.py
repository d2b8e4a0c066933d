"""Tests that the ranker learns from pairwise preferences and classifies held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.fitting import sigmoid
from feedlens.llm.quality_ranker import (
    BYTE_CLASSES,
    PAIRS_PER_DOCUMENT,
    fit_ranker,
    build_preference_pairs,
    run_quality_scores,
    score_quality,
    select_strength_cutoff,
    text_features,
)
from tests.comparing import collect_column, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"
DOCS = [
    (n, generate_text(n, 50 + n) if n % 4 else generate_text(n, 50 + n).upper())
    for n in range(100)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(60)]


def reference_features(text: str | None) -> list[float]:
    content = (text or "").encode()
    words = content.lower().split()
    lines = list(filter(None, content.lower().split(b"\n")))
    trigrams = [
        tuple(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    class_counts = [
        sum(byte in byte_class for byte in content) for byte_class in BYTE_CLASSES
    ]
    ratios = [
        count / max(len(content), 1)
        for count in (len(content) - sum(class_counts), *class_counts)
    ]
    ratios += [
        (len(items) - len(set(items))) / max(len(items), 1)
        for items in (words, trigrams, lines)
    ]
    length_stats = (
        len(words),
        len(content) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    )
    return [*np.sqrt(ratios), *np.log1p(length_stats)]


def test_features_match_reference():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 500), generate_text(2, 80, "ru")]
    expected = np.array([reference_features(text) for text in texts])
    assert text_features(pa.array(texts)) == pytest.approx(expected, abs=1e-5)


def test_each_labelled_document_is_paired_with_several_of_the_opposite_label(spark):
    labels_df = table(spark, LABELS, LABEL_SCHEMA).select("doc_id", "quality")
    pairs = build_preference_pairs(labels_df, 1000).collect()
    quality_by_id = dict(LABELS)
    assert {
        (quality_by_id[winner], quality_by_id[loser]) for winner, loser in pairs
    } == {(1, 0)}
    pair_counts = Counter(doc_id for pair in set(pairs) for doc_id in pair)
    assert (
        pair_counts.keys() == quality_by_id.keys()
        and min(pair_counts.values()) >= PAIRS_PER_DOCUMENT
    )


def test_cutoff_minimizes_classification_errors(spark):
    rng = np.random.default_rng(1)
    strengths = rng.normal(size=200).round(1)
    is_good = strengths + rng.normal(size=200) > 0
    cutoff, fraction_below = select_strength_cutoff(
        table(spark, enumerate(strengths), "doc_id long, strength double").drop(
            "quality"
        ),
        table(spark, enumerate(is_good.astype(int)), LABEL_SCHEMA).select(
            "doc_id", "quality"
        ),
    )
    errors = [
        ((strengths >= threshold) != is_good).sum()
        for threshold in (cutoff, *strengths, np.inf)
    ]
    assert errors[0] == min(errors) and fraction_below == (strengths < cutoff).mean()


@pytest.mark.parametrize("label", [0, 1])
def test_single_label_is_predicted_for_all_documents(spark, label):
    scores_df = score_quality(
        documents(spark, DOCS[:3]), table(spark, [(0, label)], LABEL_SCHEMA)
    )
    assert collect_column(scores_df, "predicted") == [label] * 3


def test_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    num_features = text_features(pa.array([""])).shape[1]
    features = rng.normal(size=(300, num_features))
    true_weights = rng.normal(0, 0.4, num_features)
    pairs = rng.integers(300, size=(8000, 2))
    logits = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    first_wins = rng.random(8000) < sigmoid(logits)
    preferences = np.where(first_wins[:, None], pairs, pairs[:, ::-1]).tolist()
    preferences += [(1, 777), (None, 2)]
    ranker = fit_ranker(
        table(
            spark, enumerate(features.tolist()), "doc_id long, features array<float>"
        ),
        table(spark, preferences, "winner long, loser long"),
        max_pairs=7000,
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.1)


def test_holdout_accuracy_on_sample_data(spark, sample_dir):
    rows = collect_rows(run_quality_scores(spark, sample_dir))
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    quality_by_id = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(sample_dir, "labels")
    }
    holdout_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in quality_by_id
    ]
    assert (
        np.mean(
            [row["predicted"] == quality_by_id[row["doc_id"]] for row in holdout_rows]
        )
        >= 0.95
    )


def test_explicit_quantile_sets_rejection_rate(spark):
    scores_df = score_quality(
        documents(spark, DOCS), table(spark, LABELS, LABEL_SCHEMA), quantile=0.4
    )
    assert (
        collect_column(scores_df.orderBy("score"), "predicted") == [0] * 40 + [1] * 60
    )


def test_edge_case_rows_and_labels(spark):
    labels = [*LABELS, (0, 1), (1, None), (None, 0), (555, 1), (2, 7)]
    rows = [*DOCS, *make_edge_case_rows()]
    scored_rows = collect_rows(
        score_quality(documents(spark, rows), table(spark, labels, LABEL_SCHEMA))
    )
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        row[0] for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    rows_by_id = {row["doc_id"]: row for row in scored_rows}
    assert [rows_by_id[n]["predicted"] for n in range(60, 100)] == [0, 1, 1, 1] * 10
    assert rows_by_id[1000]["score"] == rows_by_id[1001]["score"]


@pytest.mark.parametrize("rows", [DOCS[:3], []], ids=["some rows", "no rows"])
def test_accepts_all_documents_without_labels(spark, rows):
    scores_df = score_quality(documents(spark, rows), table(spark, [], LABEL_SCHEMA))
    assert collect_column(scores_df, "predicted") == [1] * len(rows)
