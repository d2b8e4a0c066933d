"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stop words distinguish prose from boilerplate such as menus and tables. Each stop word anchors a
signature made of that word and a chain of the content words that follow it. A fingerprint is the
set of a text's signatures, and fingerprints are compared by Jaccard similarity. Sets of very
different sizes can't be similar, so sets are partitioned by size and only the same or adjacent
partitions are compared.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feedlens.llm.batches import RaggedArray, map_chunks, lengths_to_offsets
from feedlens.llm.linking import cluster_documents
from feedlens.llm.words import LETTER_OR_DIGIT, hash_word_sequences, mix64, hash_words
from feedlens.operators.joins import join_group_aggregates
from feedlens.settings import SettingsError

# Articles, prepositions, conjunctions and auxiliaries of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from has have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pour que qui sur un une
    con del el es las lo los no para por se una y
    """.split())
SIGNATURE_BYTES = 6
SIGNATURE_BITS = 8 * SIGNATURE_BYTES
MAX_SIGNATURES = 1 << 31


@dataclass(frozen=True)
class SpotSigs:
    """Spot signatures made of an anchor and `chain` content words, taking every `distance`-th one.

    Words are runs of letters and digits, with A-Z lowercased. Chains are truncated at the end of
    the text. In a span without any of the `anchors`, every word acts as an anchor if the span has
    at least `gap` words or at least half of the text's content words. Spans also end at the
    boundaries of any line that contains anchors, so a menu is never merged with adjacent prose.
    `percent` is the similarity threshold.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain: int = 3
    distance: int = 1
    percent: int = 80
    gap: int = 16

    def __post_init__(self) -> None:
        if min(self.chain, self.distance, self.gap) < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "chain, distance and gap must be positive, and percent 1 to 100"
            )

    @property
    def partition_starts(self) -> list[int]:
        """Minimum set size of each partition. Sets two partitions apart cannot reach `percent`."""
        starts = [1]
        while starts[-1] < MAX_SIGNATURES:
            starts.append(starts[-1] * 100 // min(self.percent, 90) + 1)
        return starts

    def partitions(self, sets: RaggedArray) -> np.ndarray:
        """Return the size partition of each set, or 0 for an empty set."""
        return np.searchsorted(self.partition_starts, sets.lengths, "right")

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct signatures of each text."""
        text_bytes = RaggedArray.of_texts(texts)
        raw_lines, line_offsets = text_bytes.cut(text_bytes.values[:-1] == ord("\n"))
        lines = hash_words(raw_lines, LETTER_OR_DIGIT)
        words = RaggedArray(lines.values, lines.offsets[line_offsets])
        rows = words.rows
        anchor_hashes = hash_words(
            pa.array(self.anchors, pa.string()), LETTER_OR_DIGIT
        ).values
        is_anchor = np.asarray(pc.is_in(words.values, pa.array(anchor_hashes)))
        content_words = words.where(~is_anchor)
        spots = np.flatnonzero(is_anchor | self._in_gap(words, lines, is_anchor))

        chain_starts = np.cumsum(~is_anchor)[spots]
        text_ends = content_words.offsets[rows[spots] + 1]
        steps = range(self.distance - 1, self.chain * self.distance, self.distance)
        hashes = hash_word_sequences(
            mix64(words.values[spots]),
            content_words.values,
            chain_starts,
            text_ends,
            steps,
        )
        signatures = RaggedArray(
            hashes >> 64 - SIGNATURE_BITS, np.searchsorted(spots, words.offsets)
        )
        return signatures.distinct()

    def likeness(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        """Return each pair's Jaccard similarity: 0 if below `percent`, 1 if both sets are empty.

        Pairs whose partitions or sizes rule out `percent` are pruned without being intersected.
        """
        min_size, max_size = np.sort([left.lengths, right.lengths], axis=0)
        is_candidate = np.abs(self.partitions(left) - self.partitions(right)) <= 1
        is_candidate &= 100 * min_size >= self.percent * max_size
        intersection = np.zeros(len(is_candidate), np.int64)
        for row in np.flatnonzero(is_candidate):
            pair = (
                sets.values[sets.offsets[row] : sets.offsets[row + 1]]
                for sets in (left, right)
            )
            intersection[row] = len(np.intersect1d(*pair, assume_unique=True))
        union = min_size + max_size - intersection
        is_similar = 100 * intersection >= self.percent * union
        return np.divide(
            intersection * is_similar, union, out=np.ones(len(union)), where=union > 0
        )

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Return the inverted index keys, which are the signatures themselves."""
        return sets

    def buckets(self, sketches: DataFrame) -> DataFrame:
        """Build an inverted index of the rarest signatures for each pair of adjacent partitions.

        This is prefix filtering: two sets that reach `percent` similarity must share a signature
        among their rarest `100 - percent` percent.
        """
        postings = sketches.select("doc_id", "size", explode("keys").alias("signature"))
        with_counts = join_group_aggregates(
            postings, postings.groupBy("signature").count(), ["signature"]
        )
        rarity_rank = (
            row_number().over(
                Window.partitionBy("doc_id").orderBy("count", "signature")
            )
            - 1
        )
        prefix_postings = with_counts.withColumn(
            "rarer", rarity_rank.cast("long")
        ).where(f"count > 1 and 100 * rarer <= {100 - self.percent} * size")
        starts = lit(self.partition_starts)
        partition = size(F.filter(starts, lambda start: start <= col("size")))
        partitioned = prefix_postings.withColumn(
            "partition", explode(sequence(partition, partition + 1))
        )
        return partitioned.select(
            xxhash64("partition", "signature").alias("bucket"), "doc_id"
        )

    def _in_gap(
        self, words: RaggedArray, lines: RaggedArray, is_anchor: np.ndarray
    ) -> np.ndarray:
        """Flag words that start or lie within a span long enough for every word to be an anchor."""
        is_boundary = np.append(is_anchor, True)
        prose_lines = np.flatnonzero(lines.where(is_anchor).lengths)
        is_boundary[words.offsets] = is_boundary[lines.offsets[prose_lines]] = (
            is_boundary[lines.offsets[prose_lines + 1]]
        ) = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]
        span_lengths = np.diff(bounds)
        gap_lengths = span_lengths - is_anchor[starts]
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        n_content = words.lengths - words.where(is_anchor).lengths
        return np.repeat(
            (gap_lengths >= self.gap) | (2 * gap_lengths >= n_content[rows]),
            span_lengths,
        )


def fingerprints(
    docs: DataFrame,
    method: SpotSigs = SpotSigs(),
    keep: Sequence[str] = ("doc_id",),
    versus: Sequence[str] = (),
) -> DataFrame:
    """Return the `keep` columns plus `fingerprint`, `n_signatures` and size `partition` of `text`.

    Each text column in `versus` adds `<column>_fingerprint` and its similarity to `text`,
    `near_<column>`. A fingerprint is the sorted signatures in base64, eight characters each, and is
    empty for a null text or one without words. Duplicate rows are preserved, new columns replace
    `keep` columns of the same name, and empty input returns no rows. Long texts are not truncated.
    """

    def compute_fingerprints(texts: pa.Array, *other_texts: pa.Array) -> list:
        signatures = method.sets(texts)
        columns = [
            _written(signatures),
            signatures.lengths,
            method.partitions(signatures),
        ]
        for other_signatures in map(method.sets, other_texts):
            columns += [
                _written(other_signatures),
                method.likeness(signatures, other_signatures),
            ]
        return columns

    comparison_fields = (
        f"`{name}_fingerprint` string, `near_{name}` double" for name in versus
    )
    schema = ", ".join(
        ["fingerprint string, n_signatures long, partition long", *comparison_fields]
    )
    return map_chunks(docs, keep, compute_fingerprints, schema, ["text", *versus])


def matching_classes(docs: DataFrame, method: SpotSigs = SpotSigs()) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_signatures`, `component_id` and `kept`.

    Every pair that reaches `method.percent` is linked, with no false negatives. A text without
    words is never linked. See `cluster_documents` for how null and duplicate ids are handled.
    """
    return (
        cluster_documents(docs, method)
        .withColumnRenamed("size", "n_signatures")
        .drop("rows")
    )


def _written(sets: RaggedArray) -> pa.Array:
    signature_bytes = (
        sets.values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -SIGNATURE_BYTES:]
    )
    encoded = np.frombuffer(base64.b64encode(signature_bytes.tobytes()), np.uint8)
    return RaggedArray(
        encoded, lengths_to_offsets(sets.lengths * SIGNATURE_BITS // 6)
    ).to_texts()
