"""Build a sharded inverted index within each partition, avoiding a shuffle.

The index is a single table with one row per shard and term:

    shard, term
    df          document frequency of the term within the shard
    documents   shard-local indices of the documents containing the term, ascending
    counts      term frequency in each of those documents

Each shard also stores its document list under the empty term. In that row, `doc_ids` holds all
document IDs ordered by local index (and therefore ascending), and `counts` holds the document
lengths in terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.batches import (
    CHUNK_BYTES,
    RaggedArray,
    iter_chunks,
    lengths_to_offsets,
)
from feedlens.llm.corpus import repartition_if_small
from feedlens.llm.words import LETTER_OR_DIGIT, extract_lowercase_tokens
from feedlens.operators.tasks import BatchIterator, map_batches

DOC_LIST_TERM = ""
SHARD_POSTINGS = 3_000_000

INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "df": pa.int64(),
        "documents": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


class TermCounts(NamedTuple):
    """The vocabulary of a batch of texts and its postings (term index, text index, count)."""

    vocabulary: pa.Array
    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count terms per text. A term is a maximal run of ASCII alphanumeric or non-ASCII bytes."""
    text_bytes = RaggedArray.of_texts(texts)
    tokens, token_offsets = extract_lowercase_tokens(
        text_bytes, LETTER_OR_DIGIT.take(text_bytes.values)
    )
    encoded = tokens.to_texts().dictionary_encode()
    keys = (
        encoded.indices.to_numpy().astype(np.int64) << 32
        | RaggedArray(tokens.lengths, token_offsets).rows
    )
    keys, counts = np.unique(keys, return_counts=True)
    columns = (keys >> 32, keys & 0xFFFFFFFF, counts)
    return TermCounts(
        encoded.dictionary.cast(pa.string()),
        *(column.astype(np.int32) for column in columns),
    )


def build_posting_lists(docs: DataFrame) -> DataFrame:
    """Build the index rows. Write them out before use so that shard boundaries are fixed."""
    shard_postings = SHARD_POSTINGS

    def index_partition(batches: BatchIterator) -> BatchIterator:
        first_shard = TaskContext.get().partitionId() << 32
        for shard, parts in enumerate(
            _iter_shards(batches, shard_postings), first_shard
        ):
            yield from iter_chunks(
                _build_inverted_index(shard, *zip(*parts)), "counts", CHUNK_BYTES
            )

    texts_df = repartition_if_small(docs.select(col("doc_id").cast("long"), "text"))
    return map_batches(texts_df, index_partition, from_arrow_schema(INDEX_SCHEMA))


def _iter_shards(
    batches: BatchIterator, size: int
) -> Iterator[list[tuple[pa.Array, TermCounts]]]:
    """Yield IDs and term counts in shards of about `size` postings, skipping texts with no terms."""
    parts, num_postings = [], 0
    for batch in batches:
        for chunk in iter_chunks(batch, "text", min(CHUNK_BYTES, size)):
            term_counts = count_terms(chunk["text"])
            has_terms = np.bincount(term_counts.texts, minlength=len(chunk)) > 0
            doc_indices = np.cumsum(has_terms, dtype=np.int32) - 1
            if has_terms.any():
                ids = chunk["doc_id"].filter(has_terms)
                parts.append(
                    (ids, term_counts._replace(texts=doc_indices[term_counts.texts]))
                )
                num_postings += len(term_counts.terms)
            if num_postings >= size:
                yield parts
                parts, num_postings = [], 0
    if parts:
        yield parts


def _build_inverted_index(
    shard: int, ids: tuple[pa.Array, ...], term_counts: tuple[TermCounts, ...]
) -> pa.RecordBatch:
    vocabularies = [
        pa.array([DOC_LIST_TERM]),
        *(part.vocabulary for part in term_counts),
    ]
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    doc_ids = pa.concat_arrays(ids)
    id_order = pc.sort_indices(doc_ids)
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    doc_indices = np.argsort(id_order.to_numpy())

    term_offsets = lengths_to_offsets([len(terms) for terms in vocabularies])[1:]
    doc_offsets = lengths_to_offsets([len(chunk_ids) for chunk_ids in ids])
    keys = [doc_indices] + [
        term_ids[term_offset + part.terms] << 32 | doc_indices[doc_offset + part.texts]
        for part, term_offset, doc_offset in zip(term_counts, term_offsets, doc_offsets)
    ]
    doc_lengths = [
        np.bincount(part.texts, part.counts).astype(np.int32) for part in term_counts
    ]
    counts = np.concatenate([*doc_lengths, *(part.counts for part in term_counts)])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    doc_freqs = np.bincount(keys >> 32)
    postings = (
        RaggedArray(values[order], lengths_to_offsets(doc_freqs))
        for values in (keys.astype(np.int32), counts)
    )
    doc_list_offsets = np.minimum(np.arange(len(doc_freqs) + 1), 1) * len(doc_ids)
    doc_list = RaggedArray(doc_ids.take(id_order), doc_list_offsets)
    columns = [np.full(len(doc_freqs), shard), encoded.dictionary, doc_freqs]
    return pa.record_batch(
        [*columns, *map(RaggedArray.to_lists, (*postings, doc_list))], INDEX_SCHEMA
    )
