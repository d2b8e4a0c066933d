"""Tests spelling variant groups against a brute-force edit search. All misspellings are synthetic."""

from collections import Counter
from itertools import product
from random import Random

import pytest

from feedlens.llm import spelling
from feedlens.llm.spelling import SpellingConfig, group_variants, find_spelling_variants
from feedlens.settings import SettingsError
from tests.llm.corpora import (
    documents,
    extract_letter_runs,
    make_edge_case_rows,
    read_table_rows,
    table,
    brute_force_variants,
)

COUNTS_SCHEMA = "word string, n long"


def count_frequent_words(texts) -> dict[str, int]:
    counts = Counter(word for text in texts for word in extract_letter_runs(text))
    return {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}


def collect_variants(variants_df) -> list[tuple]:
    return sorted(map(tuple, variants_df.collect()))


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = dict(
        colour=40, color=40, colouur=20, coloour=21, clouur=3, colr=21, other=1, colxr=5
    )
    rows_by_word = {
        row.word: row
        for row in group_variants(table(spark, counts.items(), COUNTS_SCHEMA)).collect()
    }
    assert tuple(rows_by_word["clouur"]) == ("clouur", "colouur", "colour", 3, 1, 20)
    assert tuple(rows_by_word["coloour"]) == ("coloour", None, "coloour", 21, 2, None)
    assert tuple(rows_by_word["other"]) == ("other", None, "other", 1, 0, None)
    assert sorted(map(tuple, rows_by_word.values())) == brute_force_variants(counts)


@pytest.mark.parametrize("cell_words", [3, 4096])
def test_dense_vocabulary_matches_brute_force_for_any_cell_size(
    spark, monkeypatch, configure, cell_words
):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = Random(1)
    vocabulary = (
        "".join(chars)
        for length in range(1, 8)
        for chars in product("aé🙂", repeat=length)
    )
    counts = {word: 2 ** rng.randrange(9) for word in vocabulary if rng.random() < 0.8}
    assert collect_variants(
        group_variants(table(spark, counts.items(), COUNTS_SCHEMA))
    ) == brute_force_variants(counts)


def test_words_sharing_a_long_suffix_are_split_into_bounded_cells(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 100)
    stems = map("".join, product("abcdefg", repeat=4))
    counts = {f"{stem}ificationally": 1 + i % 7 for i, stem in enumerate(stems)}
    words_df = table(spark, counts.items(), COUNTS_SCHEMA)
    cell_sizes_df = (
        spelling.assign_cells(words_df).groupBy(*spelling.cell_key()).count()
    )
    assert 1 < cell_sizes_df.agg({"count": "max"}).first()[0] <= 100
    assert collect_variants(group_variants(words_df)) == brute_force_variants(counts)


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = brute_force_variants(
        count_frequent_words(
            row["text"] for row in read_table_rows(sample_dir, "documents")
        )
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_variants(find_spelling_variants(docs_df)) == expected
    assert any(parent != root for _, parent, root, *_ in expected if parent)


def test_edge_case_texts_and_very_long_words(spark):
    long_words = " ".join(
        ["x" * 20_000] * 6 + ["x" * 19_999] * 3 + ["ÉTÉ×Été Straße"] * 3
    )
    rows = [*make_edge_case_rows(), (1, long_words)]
    expected = brute_force_variants(count_frequent_words(row[1] for row in rows))
    assert collect_variants(find_spelling_variants(documents(spark, rows))) == expected
    assert ("x" * 19_999, "x" * 20_000) in [row[:2] for row in expected]
    assert not find_spelling_variants(documents(spark, [])).count()


def test_sums_duplicate_word_counts_and_drops_invalid_rows(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("b", 4),
        ("", 9),
        (None, 9),
        ("c", None),
        ("d", 0),
        ("\x00", 4),
    ]
    expected = brute_force_variants({"a": 2, "b": 4, "\x00": 4})
    assert (
        collect_variants(group_variants(table(spark, rows, COUNTS_SCHEMA))) == expected
    )


def test_rejects_ratio_that_would_allow_cycles():
    with pytest.raises(SettingsError, match="above 1"):
        SpellingConfig(ratio=1)
