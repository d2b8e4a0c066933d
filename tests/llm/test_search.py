"""Tests that BM25 search with accumulator pruning matches scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import postings, search
from feedlens.llm.accumulators import Postings, top_k_documents
from feedlens.llm.search import Bm25, SearchIndex, run_benchmark_search
from feedlens.llm.sql import BEST_MATCHES_SQL
from feedlens.settings import SettingsError
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

QUERY_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_bm25(
    docs: list[tuple], queries: list[tuple], k: int, k1=12, b=25
) -> Counter:
    doc_term_counts = [
        (row[0], Counter(extract_terms(row[1])))
        for row in docs
        if extract_terms(row[1])
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    idf = {
        term: int(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    rows = Counter()
    for item_id in {item_id for item_id, _ in queries}:
        texts = [text for query_id, text in set(queries) if query_id == item_id]
        query_terms, doc_scores = (
            Counter(term for text in texts for term in extract_terms(text)),
            [],
        )
        for doc_id, tf in doc_term_counts:
            length_norm = 100 - b + b * tf.total() * num_docs // total_terms
            term_scores = {
                t: idf[t] * (10**9 * n // (1000 * n + k1 * length_norm))
                for t, n in tf.items()
            }
            doc_scores.append(
                (
                    doc_id,
                    sum(
                        query_terms[term] * score for term, score in term_scores.items()
                    ),
                )
            )
        doc_scores.sort(key=lambda row: (-row[1], row[0] is None, row[0]))
        rows.update(
            (item_id, rank, *row)
            for rank, row in enumerate(doc_scores[:k], 1)
            if row[1]
        )
    return rows


def collect_results(results_df) -> Counter:
    return Counter(map(tuple, results_df.collect()))


def make_postings(scores_by_doc: dict[int, int]) -> Postings:
    doc_numbers = sorted(scores_by_doc)
    scores = np.array(
        [scores_by_doc[doc_number] for doc_number in doc_numbers], np.int64
    )
    return Postings(
        np.array(doc_numbers, np.int32), scores, max(scores_by_doc.values(), default=0)
    )


GAINS = st.sampled_from([2, 50]).flatmap(
    lambda max_score: st.dictionaries(st.integers(0, 14), st.integers(1, max_score))
)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(GAINS, st.integers(1, 3)), max_size=6), st.integers(1, 5))
def test_accumulator_pruning_does_not_change_results(terms, k):
    totals = sum(
        (
            Counter({doc: score * n for doc, score in scores.items()})
            for scores, n in terms
        ),
        Counter(),
    )
    ranking = top_k_documents(
        [(make_postings(scores), query_tf) for scores, query_tf in terms], 15, k
    )
    expected = sorted(totals.items(), key=lambda row: (-row[1], row[0]))[:k]
    assert list(zip(ranking.documents, ranking.scores)) == expected


def test_common_term_affects_ranking_without_creating_accumulators():
    rare_postings = make_postings(dict.fromkeys(range(0, 10_000, 1000), 100))
    common_postings = make_postings(
        {doc_number: 1 + doc_number // 2000 for doc_number in range(10_000)}
    )
    ranking = top_k_documents([(rare_postings, 1), (common_postings, 2)], 10_000, 3)
    assert ranking.accumulators == 10
    assert list(zip(ranking.documents, ranking.scores)) == [
        (8000, 110),
        (9000, 110),
        (6000, 108),
    ]


def test_document_that_can_still_tie_is_not_pruned():
    ranking = top_k_documents(
        [(make_postings({5: 7}), 1), (make_postings({2: 7}), 1)], 6, 1
    )
    assert ranking.documents.tolist() == [2]


def test_benchmark_search_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        run_benchmark_search(spark, sample_dir), sample_dir, BEST_MATCHES_SQL
    )


def test_multiple_shards_and_blocks_with_many_duplicates(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(postings, "SHARD_POSTINGS", 500)
    monkeypatch.setattr(search, "BLOCK_TERMS", 60)
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    texts = [
        generate_text(n, 5 + n % 40) if n % 3 else generate_text(0, 5)
        for n in range(300)
    ]
    docs = [(37 * n % 300, f"common {text}") for n, text in enumerate(texts)]
    queries = [(n, "common " + generate_text(n, 12)) for n in range(20)]
    SearchIndex.build(documents(spark, docs), tmp_path / "index")
    index = SearchIndex.open(spark, tmp_path / "index")
    assert index.shards > 6
    results_df = search.search(
        index, table(spark, queries, QUERY_SCHEMA), 7, Bm25(k1=20, b=75)
    )
    assert collect_results(results_df) == brute_force_bm25(
        docs, queries, 7, k1=20, b=75
    )


def test_edge_case_documents_and_queries(spark):
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 30_000)),
        (21, "x" * 20_000),
        (22, "unheard"),
    ]
    queries += [
        (None, generate_text(3, 9)),
        (23, generate_text(2, 9)),
        (23, generate_text(2, 9)),
        (23, "SAME same"),
    ]
    index = SearchIndex.build(documents(spark, make_edge_case_rows()))
    results_df = search.search(index, table(spark, queries, QUERY_SCHEMA))
    assert collect_results(results_df) == brute_force_bm25(
        make_edge_case_rows(), queries, 20
    )
    assert not search.search(index, table(spark, [], QUERY_SCHEMA)).count()


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "?!")]])
def test_empty_index_returns_no_results(spark, docs):
    index = SearchIndex.build(documents(spark, docs))
    assert not search.search(index, table(spark, [(1, "word")], QUERY_SCHEMA)).count()


def test_rejects_invalid_bm25_parameters():
    with pytest.raises(SettingsError, match="b must"):
        Bm25(b=101)
