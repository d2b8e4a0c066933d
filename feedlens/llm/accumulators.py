"""Term-at-a-time top-k retrieval with MaxScore-style accumulator pruning.

Terms are processed rarest first. While an unseen document could still reach the k-th best partial
score using all remaining terms, any posting may create an accumulator. After that, no new ones
are created: the long posting lists of common terms are only probed for existing candidates, and a
candidate is pruned once it can no longer reach the top k. Scores are integers and the bounds are
true upper bounds, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: ascending document IDs, their term scores, and the maximum score."""

    documents: np.ndarray
    gains: np.ndarray
    bound: int


class Ranking(NamedTuple):
    """The top documents, their scores, and the number of accumulators created to find them."""

    documents: np.ndarray
    scores: np.ndarray
    accumulators: int


def top_k_documents(
    terms: Sequence[tuple[Postings, int]], num_docs: int, k: int
) -> Ranking:
    """Return the top `k` of `num_docs` documents, breaking ties by lowest document ID.

    `terms` holds (postings, query term frequency) pairs, rarest first. All gains must be positive.
    """
    terms = [(postings, query_tf) for postings, query_tf in terms if postings.bound]
    remaining_bound = sum(postings.bound * query_tf for postings, query_tf in terms)
    partial_scores = np.zeros(num_docs, np.int64)
    doc_ids = np.empty(0, np.int32)
    term_index = threshold = 0
    while term_index < len(terms) and remaining_bound >= threshold:
        postings, query_tf = terms[term_index]
        previous_scores = partial_scores[postings.documents]
        doc_ids = np.concatenate([doc_ids, postings.documents[previous_scores == 0]])
        partial_scores[postings.documents] = previous_scores + query_tf * postings.gains
        term_index = term_index + 1
        remaining_bound = remaining_bound - query_tf * postings.bound
        threshold = _kth_largest(partial_scores[doc_ids], k)

    num_accumulators = len(doc_ids)
    doc_ids = np.sort(doc_ids)
    scores = partial_scores[doc_ids]
    for postings, query_tf in terms[term_index:]:
        can_reach_top_k = scores + remaining_bound >= _kth_largest(scores, k)
        doc_ids = doc_ids[can_reach_top_k]
        scores = scores[can_reach_top_k]
        indices = np.searchsorted(postings.documents, doc_ids, "right") - 1
        scores += (
            query_tf
            * postings.gains[indices]
            * (postings.documents[indices] == doc_ids)
        )
        remaining_bound -= query_tf * postings.bound

    candidates = np.flatnonzero(scores >= _kth_largest(scores, k))
    top_indices = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
    return Ranking(doc_ids[top_indices], scores[top_indices], num_accumulators)


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
