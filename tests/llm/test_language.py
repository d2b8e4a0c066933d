"""Tests for the GRU gradients and for language identification on unseen documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.gru import GruNetwork
from feedlens.llm.language import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
    run_language_id,
)
from tests.comparing import collect_column, collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

FAST_TRAINING = TrainingConfig(max_documents=60, steps=50)
LABELLED_DOCS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*LABELLED_DOCS, *make_edge_case_rows()]), FAST_TRAINING
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GruNetwork(
        *(weights.astype(float) for weights in GruNetwork.random(5, 3, 2, rng))
    )
    symbols = rng.integers(5, size=(7, 4))
    targets = rng.random((7, 2, 4))
    loss, gradient = network.gradient(symbols, targets)
    for weights, grads in zip(network, gradient):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            loss_delta = network.gradient(symbols, targets)[0] - loss
            weights[index] -= 1e-7
            assert loss_delta / 1e-7 == pytest.approx(grads[index], abs=1e-4)


def test_labels_use_bidirectional_context():
    network = GruNetwork.random(3, 4, 2, np.random.default_rng(0))
    middle_outputs = network.label(np.array([[0, 1, 0], [0, 0, 0], [0, 0, 1]]))[1, 0]
    assert len(set(middle_outputs)) == 3


def reference_hidden_states(
    network: GruNetwork, direction: int, symbols: bytes
) -> list[np.ndarray]:
    def softsign(values):
        return values / (1 + abs(values))

    states = [np.zeros(network.recurrent.shape[-1])]
    for symbol in symbols:
        input_proj = network.inputs[:, direction, symbol]
        hidden_proj = states[-1] @ network.recurrent[:, direction]
        update, reset = (softsign(input_proj[:2] + hidden_proj[:2]) + 1) / 2
        states.append(
            (1 - update) * states[-1]
            + update * softsign(input_proj[2] + reset * hidden_proj[2])
        )
    return states[1:]


def test_probabilities_match_reference_implementation():
    network = GruNetwork.random(256, 5, 3, np.random.default_rng(0))
    texts = [
        "É",
        "x" * 160,
        f"{generate_text(1, 40).title()} 12345 {generate_text(2, 20, 'ru')}",
    ]
    actual = LanguageModel(("a", "b", "c"), network).probabilities(pa.array(texts))
    for text, probabilities in zip(texts, actual):
        padded = bytes(8) + text.encode().lower() + bytes(168)
        byte_probabilities = []
        for start in range(0, len(text.encode()), 160):
            window = padded[start : start + 176]
            forward = reference_hidden_states(network, 0, window) @ network.outputs[0].T
            backward = (
                reference_hidden_states(network, 1, window[::-1])[::-1]
                @ network.outputs[1].T
            )
            for byte, exp_logits in zip(window[8:-8], np.exp(forward + backward)[8:-8]):
                if byte > 127 or chr(byte).isalpha():
                    byte_probabilities.append(exp_logits / exp_logits.sum())
        assert probabilities == pytest.approx(
            np.mean(byte_probabilities, axis=0), abs=1e-4
        )


def test_ties_resolve_to_first_language():
    zero_network = GruNetwork(
        *map(np.zeros_like, GruNetwork.random(256, 2, 2, np.random.default_rng(0)))
    )
    languages, scores = LanguageModel(("de", "en"), zero_network).predict(
        pa.array(["text"])
    )
    assert (languages.to_pylist(), scores.tolist()) == (["de"], [0.5])


def test_learns_language_from_mostly_numeric_texts(spark):
    numbers = " ".join(map(str, range(20_000)))
    rows = [(n, generate_text(n, 60, "en"), "en") for n in range(5)]
    rows += [(n, f"{generate_text(n, 60, 'de')} {numbers}", "de") for n in range(5, 10)]
    trained_model = fit_language_model(documents(spark, rows), FAST_TRAINING)
    unseen_df = documents(
        spark, [(1, generate_text(20, 30, "de")), (2, generate_text(21, 30, "en"))]
    )
    assert collect_column(
        identify_languages(unseen_df, trained_model), "lang_pred"
    ) == ["de", "en"]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(run_language_id(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [r["lang_pred"] == true_labels[r["doc_id"]] for r in rows if r["held_out"]]
        )
        >= 0.98
    )


def test_probabilities_cover_entire_long_text(model):
    text = f"{generate_text(500, 3000, 'en')} {generate_text(501, 9000, 'de')}"
    probabilities = dict(zip(model.languages, model.probabilities(pa.array([text]))[0]))
    assert probabilities == pytest.approx({"de": 0.75, "en": 0.25, "ru": 0}, abs=0.05)


def test_model_is_independent_of_partitioning(spark, model):
    retrained = fit_language_model(
        documents(spark, [*make_edge_case_rows(), *LABELLED_DOCS]).repartition(5),
        FAST_TRAINING,
    )
    assert all(map(np.array_equal, retrained.network, model.network))


def test_handles_edge_case_rows(spark, model):
    rows = collect_rows(
        identify_languages(
            documents(spark, make_edge_case_rows()), model, ["text", "score"]
        )
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in SYLLABLES) == has_letter == (row["score"] > 0)
        assert has_letter or row["lang_pred"] == "und"


def test_filter_keeps_requested_languages_and_fills_missing_labels(spark, model):
    rows = [
        (1, generate_text(600, 30, "de")),
        (2, generate_text(601, 30, "ru"), "ru"),
        (3, "123", "de"),
        (4, None),
    ]
    docs = documents(spark, rows)
    filtered_df = filter_by_language(docs, model, languages=["de", "en"])
    assert filtered_df.columns == docs.columns
    assert filtered_df.select("doc_id", "lang", "score").collect() == [
        (1, "de", "extra")
    ]


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert identify_languages(documents(spark, [(1, "text")]), model).collect() == [
        (1, "und", 0)
    ]
