"""Tests SuperMinHash against the published algorithm and clusters against all-pairs comparison."""

import duckdb
import numpy as np
import pytest

from feedlens.llm import corpus, linking
from feedlens.llm.batches import RaggedArray, lengths_to_offsets
from feedlens.llm.linking import cluster_documents
from feedlens.llm.near_duplicates import (
    EMPTY_SLOT,
    SuperMinHash,
    drop_near_duplicates,
    find_near_duplicates,
    run_near_duplicates,
    compute_signatures,
)
from feedlens.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from feedlens.llm.words import GOLDEN_GAMMA, mix64
from tests.comparing import collect_column, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def shingle_set(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def to_ragged(sets: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))


def reference_signature(elements: np.ndarray, num_slots: int) -> list[int]:
    signature = [EMPTY_SLOT] * num_slots
    for element in elements:
        draws = mix64(
            element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        permutation = list(range(num_slots))
        for rank, draw in enumerate(draws):
            swap_index = rank + ((draw >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
            )
    return signature


def test_early_termination_does_not_change_signatures():
    rng = np.random.default_rng(0)
    sets = [
        rng.integers(1 << 63, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 9, 60, 700)
    ]
    assert compute_signatures(to_ragged(sets), 40).tolist() == [
        reference_signature(elements, 40) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(
        1 << 63, size=(1500, 40), dtype=np.uint64
    )
    left, right = (
        compute_signatures(to_ragged([*side]), 128)
        for side in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


def test_sample_data_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert not all(row[-1] for row in expected)
    assert sorted(run_near_duplicates(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("block_elements", [8000, 1_000_000])
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, block_elements, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    original = generate_text(0, 150)
    passage = generate_text(1, 100)
    unique_words = [f"w{n}" for n in range(400)]
    variants = [edited(original, seed, 5) for seed in range(200, 230)]
    texts = [
        *(edited(original, seed, seed % 8) for seed in range(120)),
        *(
            edited(text, n + seed_offset, 1)
            for n, text in enumerate(variants)
            for seed_offset in (300, 400)
        ),
        *(f"{passage} {generate_text(seed, seed % 40)}" for seed in range(500, 560)),
        *(" ".join(unique_words[start : start + 94]) for start in range(0, 150, 10)),
        *(" ".join(unique_words[start : start + 93]) for start in range(250, 300, 10)),
        *(
            "Few Words",
            "few\twords",
            "few words more",
            "É",
            "é",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
    ]
    texts_by_id = {i * 7919 % 1009: text for i, text in enumerate(texts)}
    shingles = {doc_id: shingle_set(text, 5) for doc_id, text in texts_by_id.items()}
    clusters_df = cluster_documents(
        documents(spark, texts_by_id.items()), SuperMinHash(), block_elements
    )
    expected = [
        (n, len(shingles[n]), min_id, n == min_id, 1)
        for n, min_id in brute_force_components(shingles, 80).items()
    ]
    assert sorted(clusters_df.collect()) == sorted(expected)


@pytest.mark.parametrize("own_words", [45, 22])
def test_shuffle_size_scales_linearly_for_pages_sharing_a_template(
    spark, monkeypatch, own_words
):
    template = generate_text(0, 150 - own_words)
    captured_dfs = []
    original_roots = linking._roots
    monkeypatch.setattr(
        linking,
        "_roots",
        lambda *args: captured_dfs.append(args[0]) or original_roots(*args),
    )
    shuffled_row_counts = []
    for num_pages in (200, 400):
        pages = [
            f"{template} {generate_text(seed, own_words, 'de')}"
            for seed in range(num_pages)
        ]
        texts = dict(enumerate([*pages, *(f"{page} edited" for page in pages)]))
        clusters_df = cluster_documents(
            documents(spark, texts.items()), SuperMinHash(), 8000
        )
        expected = brute_force_components(
            {n: shingle_set(text, 5) for n, text in texts.items()}, 80
        )
        assert dict(clusters_df.select("doc_id", "component_id").collect()) == expected
        shuffled_row_counts.append(
            sum(members_df.count() for members_df in captured_dfs)
        )
        captured_dfs.clear()
    assert shuffled_row_counts[1] <= 2.5 * shuffled_row_counts[0]


def test_keeps_one_row_per_cluster_and_duplicate_id(spark):
    text = generate_text(7, 200)
    rows = [
        *make_edge_case_rows(),
        (None, text),
        (5, text),
        (5, text),
        (4, edited(text, 0, 1)),
        (6, "a b"),
    ]
    docs_df = documents(spark, [*rows, (6, "another text")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [None, None, 4, 6, *range(999, 1012)]
    assert (
        collect_column(
            deduplicated_df.where("kept = 'extra'").orderBy("doc_id"), "doc_id"
        )
        == expected
    )


def test_empty_input(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []
