"""Subword segmentation lattice with n-best search.

A forward Viterbi pass computes the best score at every position. An edge's loss is the best score
at its end position minus the best score through that edge. A backward A* search ranks each partial
path by its own score plus the Viterbi score of the remaining prefix. This heuristic is exact: the
priority equals the best total score minus the accumulated loss, so complete paths are popped in
order without expanding unnecessary nodes. Scores are integers, so ties compare exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise

import numpy as np

from feedlens.llm.batches import RaggedArray, lengths_to_offsets

INFINITE_COST = np.iinfo(np.int64).max


class Trie:
    """Vectorized trie that matches pieces at all positions. Keys are `node * 256 + next_byte`."""

    def __init__(self, pieces: Mapping[bytes, int]) -> None:
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        nodes = [b"", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        self._keys = np.array(
            [-1, *(node_ids[node[:-1]] << 8 | node[-1] for node in nodes[1:])]
        )
        self._ids = np.array([pieces.get(node, -1) for node in nodes], np.int32)

    def matches(
        self, words: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of all pieces found in `words`, by increasing length."""
        starts = np.arange(len(words.values))
        nodes = np.zeros_like(starts)
        word_ends = words.offsets[words.rows + 1]
        for length in count(1):
            lookup_keys = nodes << 8 | words.values[starts + (length - 1)]
            nodes = np.searchsorted(self._keys, lookup_keys, "right") - 1
            exists = self._keys[nodes] == lookup_keys
            ids = self._ids[nodes]
            matched = np.flatnonzero(exists & (ids >= 0))
            yield starts[matched], starts[matched] + length, ids[matched]
            active = np.flatnonzero(exists & (starts + length < word_ends))
            if not len(active):
                return
            starts = starts[active]
            nodes = nodes[active]
            word_ends = word_ends[active]


class Lattice:
    """Segmentation lattice for a batch of concatenated words. Runs Viterbi on construction.

    Edges must be sorted by increasing length, and the start of every edge must be reachable.
    """

    def __init__(
        self,
        words: RaggedArray,
        starts: np.ndarray,
        ends: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        order = np.argsort(ends, kind="stable")
        self._bounds = words.offsets
        self._starts = starts[order]
        ends = ends[order]
        self._ids = ids[order]
        self._first_into = lengths_to_offsets(
            np.bincount(ends, minlength=len(words.values) + 1)
        )

        best_scores, edge_path_scores = self._viterbi(words, ends, scores[self._ids])
        self._losses = best_scores[ends] - edge_path_scores
        self.scores = best_scores[self._bounds[1:]]
        self.best_paths, self.detours = self._traced_back(ends)

    def ranked_paths(
        self, words: Sequence[int]
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield every segmentation of the word sequence, best first, as (loss, ids per word)."""
        word_starts = self._bounds[words].tolist()
        word_ends = self._bounds[np.add(words, 1, dtype=np.intp)].tolist()
        tiebreaker = count(0, -1)
        queue = [(0, len(words) - 1, word_ends[-1], next(tiebreaker), None)]
        while queue:
            loss, word_idx, end, _, suffix = heapq.heappop(queue)
            if end > word_starts[word_idx]:
                incoming = slice(self._first_into[end], self._first_into[end + 1])
                edges = (
                    values[incoming].tolist()
                    for values in (self._losses, self._starts, self._ids)
                )
                for edge_loss, start, piece_id in zip(*edges):
                    path = (word_idx, piece_id, suffix)
                    heapq.heappush(
                        queue,
                        (loss + edge_loss, word_idx, start, next(tiebreaker), path),
                    )
            elif word_idx:
                heapq.heappush(
                    queue,
                    (
                        loss,
                        word_idx - 1,
                        word_ends[word_idx - 1],
                        next(tiebreaker),
                        suffix,
                    ),
                )
            else:
                segmentation = [[] for _ in words]
                while suffix:
                    word_idx, piece_id, suffix = suffix
                    segmentation[word_idx].append(piece_id)
                yield loss, segmentation

    def _viterbi(
        self, words: RaggedArray, ends: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best within-word prefix score at each position and through each edge."""
        word_starts = words.offsets[words.rows][self._starts]
        # A word's start is also the previous word's end, so map all starts to position 0 (score 0).
        sources = self._starts * (self._starts > word_starts)
        depths = ends - word_starts
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        best_scores = np.full(len(words.values) + 1, np.iinfo(np.int64).min)
        best_scores[0] = 0
        for start, end in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            edges = order[start:end]
            np.maximum.at(
                best_scores, ends[edges], best_scores[sources[edges]] + scores[edges]
            )
        return best_scores, best_scores[sources] + scores

    def _traced_back(self, ends: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Backtrack to get each word's best piece ids and the loss of its second-best path.

        Ties are broken in favor of the longer last piece.
        """
        optimal_edges = np.flatnonzero(self._losses == 0)
        backpointers = np.zeros(len(self._first_into), np.intp)
        np.maximum.at(backpointers, ends[optimal_edges], optimal_edges)
        alternative_edges = np.flatnonzero(backpointers[ends] != np.arange(len(ends)))
        alternative_losses = np.full(len(backpointers), INFINITE_COST)
        np.minimum.at(
            alternative_losses, ends[alternative_edges], self._losses[alternative_edges]
        )

        on_path = np.zeros(len(backpointers), bool)
        positions = self._bounds[1:]
        on_path[0] = True
        while len(positions):
            on_path[positions] = True
            positions = self._starts[backpointers[positions]]
            positions = positions[~on_path[positions]]
        positions = np.flatnonzero(on_path)[1:]
        path_offsets = np.searchsorted(positions, self._bounds, "right")
        second_best_losses = np.minimum.reduceat(
            alternative_losses[positions], path_offsets[:-1]
        )
        return (
            RaggedArray(self._ids[backpointers[positions]], path_offsets),
            second_best_losses,
        )
