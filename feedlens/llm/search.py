"""Ranked lexical search: exact top-k BM25 retrieval using integer scores.

For N documents with L terms in total, a term with document frequency df has the IDF weight

    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))

and its score contribution for a document of length n with term frequency tf is

    w * ((10**9 * tf) div (1000 * tf + k1 * m))    where    m = 100 - b + (b * n * N) div L

Each (index shard, query block) pair is scored separately and receives only the posting lists that
the block needs. This limits skew: a common term is processed one shard's posting list at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    lit,
    ln,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from feedlens.llm.accumulators import Postings, top_k_documents
from feedlens.llm.batches import RaggedArray, map_chunks, lengths_to_offsets
from feedlens.llm.corpus import read_corpus
from feedlens.llm.postings import DOC_LIST_TERM, build_posting_lists, count_terms
from feedlens.operators.joins import MAX_BROADCAST_BYTES
from feedlens.operators.ranking import top_n_per_group
from feedlens.operators.tasks import create_local_df, choose_task_count
from feedlens.settings import SettingsError, require_non_negative_int
from feedlens.storage.scratch import materialize, materialize_with_metrics

DEFAULT_TOP_K = 20
BLOCK_TERMS = 50_000
TERM_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class Bm25:
    """BM25 term frequency saturation (`k1`, tenths) and length normalization (`b`, hundredths)."""

    k1: int = 12
    b: int = 25

    def __post_init__(self) -> None:
        require_non_negative_int("k1", self.k1)
        if self.b not in range(101):
            raise SettingsError(
                f"b must be a whole number from 0 to 100, not {self.b!r}"
            )


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: posting lists plus shard, document and total term counts."""

    postings: DataFrame
    shards: int
    documents: int
    terms: int

    @classmethod
    def build(cls, docs_df: DataFrame, folder: str | None = None) -> SearchIndex:
        """Index each `text` by `doc_id`, writing to a scratch table or to a new `folder`.

        Texts with no terms, including null and empty ones, are skipped. Long texts are not
        truncated, and duplicate rows are indexed as separate documents. Other columns are ignored.
        Empty input produces an empty index.
        """
        if folder is None:
            return cls._of(materialize(build_posting_lists(docs_df)))
        build_posting_lists(docs_df).write.parquet(str(folder))
        return cls.open(docs_df.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SearchIndex:
        """Load a previously built index from `folder`."""
        return cls._of(spark.read.parquet(str(folder)))

    @classmethod
    def _of(cls, postings_df: DataFrame) -> SearchIndex:
        term_count = aggregate(
            "counts", lit(0).cast("long"), lambda acc, length: acc + length
        )
        doc_lists_df = postings_df.where(col("term") == DOC_LIST_TERM)
        totals = doc_lists_df.agg(count("*"), F.sum("df"), F.sum(term_count)).first()
        return cls(postings_df, *(total or 0 for total in totals))


def search(
    index: SearchIndex,
    queries_df: DataFrame,
    k: int = DEFAULT_TOP_K,
    scoring: Bm25 = Bm25(),
) -> DataFrame:
    """Return `item_id`, `rank`, `doc_id` and `score` of the top `k` documents per query `text`.

    Every occurrence of a query term counts toward the score. Only positive scores are returned,
    so null and empty queries produce no rows. Ties are broken by ascending doc_id, nulls last.
    Long queries are not truncated. Duplicate rows are dropped, and distinct texts with the same
    item_id (which may be null) are merged into one query. Other columns are ignored. Empty input
    produces no rows.
    """
    if k < 1:
        raise SettingsError(f"k must be at least 1, not {k}")
    spark = queries_df.sparkSession
    documents = index.documents
    total_terms = index.terms
    query_terms_df, metrics = materialize_with_metrics(
        _count_query_terms(queries_df),
        count=count("*"),
        text_bytes=F.sum(octet_length("term")),
    )
    num_blocks = max(ceil(metrics["count"] / BLOCK_TERMS), 1)
    query_bytes = (metrics["text_bytes"] or 0) + TERM_OVERHEAD_BYTES * metrics["count"]
    join_hint = "broadcast" if query_bytes <= MAX_BROADCAST_BYTES else "merge"

    matched_df = index.postings.join(
        query_terms_df.select("term").distinct().hint(join_hint), "term", "left_semi"
    )
    idf = floor(1000 * ln(lit(2 * documents + 2) / (2 * F.sum("df") + 1)))
    weights_df = matched_df.groupBy("term").agg(idf.alias("weight")).where("weight > 0")
    term_uses_df = query_terms_df.groupBy(
        "term", pmod(xxhash64("item_id"), lit(num_blocks)).alias("block")
    ).agg(collect_list(struct("item_id", "repeats")).alias("uses"))
    doc_list_rows = [
        {"term": DOC_LIST_TERM, "block": block, "weight": 0}
        for block in range(num_blocks)
    ]
    block_terms_df = term_uses_df.join(weights_df, "term").unionByName(
        create_local_df(spark, doc_list_rows, "term string, block long, weight long"),
        allowMissingColumns=True,
    )

    def rank_shard(posting_lists: pa.Table) -> pa.Table:
        return _search_shard(posting_lists, k, scoring, documents, total_terms)

    candidates_df = (
        index.postings.drop("df")
        .join(materialize(block_terms_df).hint(join_hint), "term")
        .drop("term")
        .repartition(
            choose_task_count(spark, index.shards * num_blocks), "shard", "block"
        )
        .groupBy("shard", "block")
        .applyInArrow(rank_shard, "item_id long, doc_id long, score long")
    )
    rank_order = [desc("score"), asc_nulls_last("doc_id")]
    top_k_df = top_n_per_group(candidates_df, ["item_id"], rank_order, k, "rank")
    return top_k_df.select("item_id", col("rank").cast("int"), "doc_id", "score")


def run_benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents most similar to each benchmark item, to check for contamination."""
    index = SearchIndex.build(read_corpus(spark, data_dir, "documents"))
    return search(index, read_corpus(spark, data_dir, "benchmark"))


def _count_query_terms(queries_df: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> list[pa.Array]:
        term_counts = count_terms(texts)
        order = np.argsort(term_counts.texts)
        offsets = lengths_to_offsets(
            np.bincount(term_counts.texts, minlength=len(texts))
        )
        columns = (
            term_counts.vocabulary.take(term_counts.terms[order]),
            term_counts.counts[order],
        )
        return [RaggedArray(values, offsets).to_lists() for values in columns]

    distinct_df = queries_df.select(col("item_id").cast("long"), "text").distinct()
    tokenized_df = map_chunks(
        distinct_df, ["item_id"], tokenize, "term array<string>, repeats array<int>"
    )
    exploded_df = tokenized_df.select("item_id", inline(arrays_zip("term", "repeats")))
    return exploded_df.groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats"))


def _search_shard(
    posting_lists: pa.Table, k: int, scoring: Bm25, documents: int, total_terms: int
) -> pa.Table:
    """Return the top `k` documents in one shard for each query in one block.

    Sorting by descending weight puts the rarest terms first and the document list row last.
    """
    (posting_lists,) = (
        posting_lists.sort_by([("weight", "descending")]).combine_chunks().to_batches()
    )
    doc_ids = posting_lists["doc_ids"][-1].values
    doc_lengths = posting_lists["counts"][-1].as_py()
    relative_lengths = np.array(
        [scoring.b * length * documents // total_terms for length in doc_lengths]
    )
    postings = _score_postings(
        posting_lists[:-1], scoring.k1 * (100 - scoring.b + relative_lengths)
    )

    item_ids, query_term_freqs = pc.list_flatten(posting_lists["uses"]).flatten()
    encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
    item_order = np.argsort(encoded_ids.indices.to_numpy(), kind="stable")
    term_indices = (
        pc.list_parent_indices(posting_lists["uses"]).take(item_order).to_pylist()
    )
    query_terms = list(
        zip(
            map(postings.__getitem__, term_indices),
            query_term_freqs.take(item_order).to_pylist(),
        )
    )
    query_bounds = pairwise(
        lengths_to_offsets(np.bincount(encoded_ids.indices.to_numpy())).tolist()
    )
    rankings = [
        top_k_documents(query_terms[start:end], len(doc_lengths), k)
        for start, end in query_bounds
    ]

    empty = np.empty(0, np.int64)
    query_indices = np.repeat(
        np.arange(len(rankings)), [len(ranking.scores) for ranking in rankings]
    )
    doc_indices = np.concatenate([empty, *(ranking.documents for ranking in rankings)])
    scores = np.concatenate([empty, *(ranking.scores for ranking in rankings)])
    columns = [
        encoded_ids.dictionary.take(query_indices),
        doc_ids.take(doc_indices),
        scores,
    ]
    return pa.table(columns, names=["item_id", "doc_id", "score"])


def _score_postings(
    posting_lists: pa.RecordBatch, length_norms: np.ndarray
) -> list[Postings]:
    """Score each posting once for all queries in a block, dropping scores that round to 0."""
    doc_indices, term_freqs = RaggedArray.of_lists(
        posting_lists["documents"]
    ), RaggedArray.of_lists(posting_lists["counts"])
    term_freqs = term_freqs.values.astype(np.int64)
    weights = posting_lists["weight"].to_numpy()[doc_indices.rows]
    scores = weights * (
        10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices.values])
    )
    doc_indices, scores = doc_indices.where(scores > 0), scores[scores > 0]
    return [
        Postings(
            doc_indices.values[start:end],
            scores[start:end],
            int(scores[start:end].max(initial=0)),
        )
        for start, end in pairwise(doc_indices.offsets.tolist())
    ]
