"""Near-duplicate detection with SuperMinHash (Ertl, 2017), LSH banding and exact verification.

In plain MinHash an element draws an independent value for each slot of the signature. SuperMinHash
instead assigns the ranks 0, 1, 2, ... to the slots using a random permutation per element. A low
rank in one slot implies higher ranks in the others, which reduces variance. It also allows early
termination once every slot is filled, since a higher rank can never become the minimum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from feedlens.llm.batches import RaggedArray
from feedlens.llm.corpus import read_corpus
from feedlens.llm.linking import deduplicate_by_cluster, cluster_documents
from feedlens.llm.words import GOLDEN_GAMMA, mix64, shingles, hash_words
from feedlens.settings import SettingsError

EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SuperMinHash:
    """Matches sets of `shingle_words`-word shingles with at least `percent` Jaccard similarity.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    is a single shingle. Shingles are stored as 64-bit hashes. With the default bands, the false
    negative rate is about three in a million at exactly 80 percent similarity, and below one in
    10^12 at 90 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_slots: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_slots) < 1
            or not 0 < self.percent <= 100
        ):
            raise SettingsError(
                "shingles and bands need a positive size, and percent 1 to 100"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text."""
        return shingles(hash_words(texts), self.shingle_words).distinct()

    def keys(self, shingle_sets: RaggedArray) -> RaggedArray:
        """Return one hash per LSH band of each set's signature."""
        signatures = compute_signatures(shingle_sets, self.bands * self.band_slots)
        band_hashes = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for slot_values in np.split(signatures, self.band_slots, axis=1):
            band_hashes = mix64(band_hashes + slot_values)
        return RaggedArray(
            band_hashes.ravel(), np.arange(len(signatures) + 1) * self.bands
        )

    def buckets(self, sketches: DataFrame) -> DataFrame:
        """Explode the band hashes into one (`bucket`, `doc_id`) row per band."""
        return sketches.select(explode("keys").alias("bucket"), "doc_id")


def compute_signatures(shingle_sets: RaggedArray, num_slots: int) -> np.ndarray:
    """Compute the SuperMinHash signatures, one row per set.

    Each slot stores its minimum rank in the high bits and a random fraction in the low 32 bits.
    The Fisher-Yates shuffles of all elements advance together, one step per iteration. Permutations
    are only allocated for elements whose set still has an empty slot after the first step.
    """
    signatures = np.full((len(shingle_sets.lengths), num_slots), EMPTY_SLOT)
    elements = shingle_sets.values
    rows = shingle_sets.rows
    for rank in range(num_slots):
        hashes = mix64(elements + (rank + 1) * GOLDEN_GAMMA % (1 << 64))
        slots = rank + ((hashes >> 32) * (num_slots - rank) >> 32).astype(np.intp)
        if rank:
            swap_indices = offsets + slots
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            rows * num_slots + slots,
            hashes & 0xFFFFFFFF | rank << 32,
        )

        is_active = (signatures.max(axis=1) == EMPTY_SLOT)[rows]
        elements = elements[is_active]
        rows = rows[is_active]
        if not len(rows):
            break
        if rank:
            offsets = offsets[is_active]
        else:
            offsets = np.arange(len(rows)) * num_slots
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(rows)
            )
            permutations[offsets + slots[is_active]] = 0
    return signatures


def find_near_duplicates(
    docs: DataFrame, method: SuperMinHash = SuperMinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and the `kept` flag for each document.

    Null or blank texts have no shingles and never match. Long texts are not truncated. Empty input
    returns no rows. See `cluster_documents` for the handling of ties, null and duplicate ids, and
    other columns.
    """
    return (
        cluster_documents(docs, method)
        .withColumnRenamed("size", "n_shingles")
        .drop("rows")
    )


def drop_near_duplicates(
    docs: DataFrame, method: SuperMinHash = SuperMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    return deduplicate_by_cluster(docs, cluster_documents(docs, method))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents by the similarity of their 4-word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    return find_near_duplicates(docs, SuperMinHash(shingle_words=4))
