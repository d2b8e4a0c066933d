"""Cluster documents into the connected components of a Jaccard similarity graph.

A `SimilarityMethod` converts texts to sets and assigns them to candidate buckets. The remaining
steps are the same for every method:

1. Deduplicate documents with identical sets, using the smallest id as the representative.
2. Merge buckets with the same smallest member into a cell, so each set is shuffled once per cell.
3. Partition cells into blocks of bounded size. Each task verifies the pairs in a block against the
   full sets, runs union-find, and emits one edge per document.
4. For a multi-block cell, replicate a pivot document (`hub`) to every block. If the unmatched
   members (`stray`, not connected to the pivot) fit in one block, compare them with all other
   members. Otherwise, as with pages that share only a template, regroup them into new cells by
   prefix filtering on their rarest elements. Exact bounds prune the remaining pairs.
5. Merge the edges from all tasks into connected components.

No candidate is dropped, and the cost of a large group of near-duplicates is linear in its size.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from feedlens.llm.batches import RaggedArray, map_chunks
from feedlens.llm.corpus import broadcast_if_small, named
from feedlens.operators.components import connected_components
from feedlens.operators.joins import join_group_aggregates
from feedlens.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

BLOCK_ELEMENTS = 1 << 19
# Fixed cost added to each member's element count, which also caps the members per block.
MEMBER_OVERHEAD_ELEMENTS = 384

MAX_SPARSE_FREQUENCY = 12
DENSE_COLUMNS = 2048


class SimilarityMethod(Protocol):
    """Strategy for converting documents to sets and generating candidate matches."""

    percent: int

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted set of 64-bit elements."""

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Return the 64-bit keys used to assign each set to buckets."""

    def buckets(self, sketches: DataFrame) -> DataFrame:
        """Map rows of `doc_id`, set `size` and `keys` to rows of `bucket` and `doc_id`."""


def cluster_documents(
    docs: DataFrame, method: SimilarityMethod, block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """Return the set `size`, `component_id`, `kept` flag and row count (`rows`) per `doc_id`.

    Each component is identified by its smallest id, which is the document kept. The threshold
    `method.percent` is inclusive. Empty sets, such as those of null texts, match nothing. Rows
    sharing an id count as one document, represented by the text with the largest hash. Null ids
    collapse to a single row, which is kept and matches nothing. Other columns are ignored.
    """

    def compute_sketches(texts: pa.Array) -> list:
        sets = method.sets(texts)
        element_sets = (
            sets.values[start:end] for start, end in pairwise(sets.offsets.tolist())
        )
        digests = [
            hashlib.sha256(elements).digest()[:16] if len(elements) else None
            for elements in element_sets
        ]
        return [
            sets.lengths,
            pa.array(digests, pa.binary()),
            _to_long_lists(method.keys(sets)),
        ]

    texts = docs.select("doc_id", "text", xxhash64("text").alias("version"))
    row_sketches = map_chunks(
        texts,
        ["doc_id", "version"],
        compute_sketches,
        "size long, digest binary, keys array<long>",
    )
    doc_sketches = row_sketches.groupBy("doc_id").agg(
        max_by(struct("size", "digest", "keys"), "version").alias("sketch"),
        count("*").alias("rows"),
    )
    digest = when(isnotnull("doc_id"), col("digest"))
    sketches = materialize(
        doc_sketches.select("doc_id", "sketch.*", "rows").withColumn("digest", digest)
    )

    digest_groups = sketches.dropna(subset="digest").groupBy("digest", "size")
    representatives = digest_groups.agg(
        F.min("doc_id").alias("doc_id"), first("keys").alias("keys")
    )
    cells, member_count = materialize_with_count(
        _buckets_to_cells(method.buckets(representatives.drop("digest")))
    )
    candidate_texts = texts.join(
        broadcast_if_small(cells.select("doc_id"), member_count), "doc_id", "left_semi"
    )
    edges = _verify_edges(
        cells,
        _build_element_sets(candidate_texts, method),
        method.percent,
        block_elements,
    )

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    digest_components = representatives.join(components, "doc_id", "left").select(
        "digest", coalesce("component", "doc_id").alias("component")
    )
    component = coalesce("component", "doc_id")
    is_kept = component.eqNullSafe(col("doc_id"))
    return join_group_aggregates(
        sketches, digest_components, ["digest"], "left"
    ).select(
        "doc_id", "size", component.alias("component_id"), is_kept.alias("kept"), "rows"
    )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row of `docs` per cluster, with all columns. All rows with a null id are kept."""
    duplicates, metrics = materialize_with_metrics(
        clusters.where("not kept or rows > 1").select("doc_id", "kept"),
        ids=count("*"),
        repeated=count_if("kept"),
    )
    columns = list(map(named, docs.columns))
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id"), metrics["ids"]),
        "doc_id",
        "anti",
    )
    if not metrics["repeated"]:
        return unique_docs.select(*columns)
    repeated_ids = broadcast_if_small(
        duplicates.where("kept").select("doc_id"), metrics["repeated"]
    )
    repeated_groups = docs.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id")
    deduplicated = repeated_groups.agg(
        max_by(struct(*columns), xxhash64("text")).alias("row")
    )
    return deduplicated.select("row.*").unionByName(unique_docs)


def _to_long_lists(rows: RaggedArray) -> pa.Array:
    return RaggedArray(rows.values.view(np.int64), rows.offsets).to_lists()


def _buckets_to_cells(buckets: DataFrame) -> DataFrame:
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("cell"), count("*").alias("n")
    )
    members = join_group_aggregates(
        buckets, bucket_stats.where("n > 1").hint("shuffle_hash"), ["bucket"]
    )
    return members.select("cell", "doc_id").distinct()


def _build_element_sets(texts: DataFrame, method: SimilarityMethod) -> DataFrame:
    def compute_sets(chunk: pa.Array) -> list:
        sets = method.sets(chunk)
        return [sets.lengths, _to_long_lists(sets)]

    deduplicated = texts.groupBy("doc_id").agg(max_by("text", "version").alias("text"))
    return materialize(
        map_chunks(
            deduplicated, ["doc_id"], compute_sets, "size long, elements array<long>"
        )
    )


def _verify_edges(
    cells: DataFrame,
    sets: DataFrame,
    percent: int,
    block_elements: int,
    regroup: bool = True,
) -> DataFrame:
    """Return edges that connect exactly those members of each cell that match transitively."""
    sized_members = cells.join(sets.select("doc_id", "size"), "doc_id")
    cell_cost = F.sum(col("size") + MEMBER_OVERHEAD_ELEMENTS)
    block_counts = sized_members.groupBy("cell").agg(
        least(ceil(cell_cost / block_elements), count("*") - 1).alias("blocks")
    )
    members, metrics = materialize_with_metrics(
        join_group_aggregates(sized_members, block_counts, ["cell"]).withColumn(
            "block", pmod(F.hash("doc_id"), "blocks")
        ),
        crowded=count_if(col("blocks") > 1),
    )
    single_block_members = members.where("blocks = 1").withColumns(
        {"tile": array("block"), "hub": lit(False)}
    )
    roots = _roots(single_block_members, sets, percent).drop("cell")
    if not metrics["crowded"]:
        return roots

    block_roots, members = _cluster_around_pivots(
        members.where("blocks > 1"), sets, percent
    )
    num_unmatched_blocks = ceil(F.max("blocks") * count_if("stray") / count("*")).alias(
        "packs"
    )
    needs_regroup = lit(regroup) & (col("packs") > 1)
    unmatched_cells, metrics = materialize_with_metrics(
        members.groupBy("cell").agg(num_unmatched_blocks).where("packs > 0"),
        scattered=count_if(needs_regroup),
        packed=count_if(~needs_regroup),
    )
    roots = roots.union(block_roots)
    if metrics["packed"]:
        tiles = _cross_block_tiles(
            join_group_aggregates(
                members, unmatched_cells.where(~needs_regroup), ["cell"]
            )
        )
        roots = roots.union(_roots(tiles, sets, percent).drop("cell"))
    if metrics["scattered"]:
        members_to_regroup = join_group_aggregates(
            members, unmatched_cells.where(needs_regroup), ["cell"]
        )
        cells = materialize(
            _buckets_to_cells(_prefix_filter_buckets(members_to_regroup, sets, percent))
        )
        roots = roots.union(
            _verify_edges(cells, sets, percent, block_elements, regroup=False)
        )
    return roots


def _slack(num_differences: Column, percent: int) -> Column:
    return (100 - percent) * col("size") - (100 + percent) * num_differences


def _cluster_around_pivots(
    members: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-block roots of multi-block cells, and their members with a `stray` flag.

    The symmetric difference of two matching sets is at most (100 - percent) / (100 + percent) of
    their combined size, and it includes every element unique to either set. A set's slack is its
    share of that budget minus its unique elements, so two sets can match only if their slacks sum
    to at least zero.
    """
    member_sets = sets.join(members.select("doc_id"), "doc_id", "left_semi")
    element_groups = member_sets.select(
        "doc_id", explode("elements").alias("element")
    ).groupBy("element")
    unique_elements = element_groups.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    ).where("n = 1")
    slack = _slack(coalesce("count", lit(0)), percent)
    with_unique_counts = members.join(
        unique_elements.groupBy("doc_id").count(), "doc_id", "left"
    )
    members = materialize(with_unique_counts.withColumn("slack", slack))
    pivots = members.groupBy("cell").agg(F.max(struct("slack", "doc_id")).alias("best"))
    members = join_group_aggregates(members, pivots, ["cell"]).where(
        "slack + best.slack >= 0"
    )
    members = materialize(
        members.withColumn("hub", col("doc_id") == col("best.doc_id"))
    )

    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = explode(when(col("hub"), all_blocks).otherwise(array("block")))
    tiled_members = members.withColumn("tile", assigned_block).withColumn(
        "tile", array("tile")
    )
    block_roots = materialize(_roots(tiled_members, sets, percent))
    with_roots = members.join(block_roots, ["cell", "doc_id"])
    return block_roots.drop("cell"), with_roots.withColumn(
        "stray", expr("root != best.doc_id")
    )


def _cross_block_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles pairing each block with each block of unmatched members (`packs`)."""
    all_blocks, all_unmatched_blocks = (
        sequence(lit(0), col(n) - 1) for n in ("blocks", "packs")
    )
    unmatched_block = pmod(F.hash("doc_id"), "packs")
    row_tiles = transform(
        all_unmatched_blocks, lambda other_block: array("block", other_block)
    )
    column_tiles = transform(all_blocks, lambda block: array(block, unmatched_block))
    tiles = when(col("stray"), array_union(row_tiles, column_tiles)).otherwise(
        row_tiles
    )
    return members.withColumn("tile", explode(tiles))


def _prefix_filter_buckets(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Build buckets so that each `stray` member shares one with every member it matches.

    Two sets are bucketed together by their rarest common element. All rarer elements belong to
    their symmetric difference, so only a short prefix of each set has enough slack. Posting lists
    are grouped by block, so joining in the frequency of a boilerplate element takes few rows.
    """
    block_key = F.min(xxhash64("cell", "block")).alias("home")
    candidates = members.groupBy("doc_id").agg(
        bool_or("stray").alias("stray"), block_key
    )
    postings = candidates.join(sets, "doc_id").withColumn("bucket", explode("elements"))
    posting_list = collect_list(struct("doc_id", "stray", "size")).alias("holders")
    frequencies = postings.groupBy("bucket").count().where("count > 1")
    inverted_index = join_group_aggregates(
        postings.groupBy("bucket", "home").agg(posting_list), frequencies, ["bucket"]
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    prefixes = materialize(
        inverted_index.select("bucket", "count", inline("holders"))
        .withColumn("rarer", col("size") - row_number().over(by_frequency_desc))
        .where(f"100 * rarer <= {100 - percent} * size")
        .select(
            "bucket", "doc_id", "stray", _slack(col("rarer"), percent).alias("slack")
        )
    )
    max_slacks = prefixes.groupBy("bucket").agg(
        F.max("slack").alias("of_any"),
        F.max(expr("if(stray, slack, null)")).alias("of_strays"),
    )
    can_match = "slack + if(stray, of_any, of_strays) >= 0"
    return (
        join_group_aggregates(prefixes, max_slacks, ["bucket"])
        .where(can_match)
        .select("bucket", "doc_id")
    )


def _roots(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find each member's `root` per `tile`: the `hub` if connected, else the smallest connected id."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("hub", "descending"), ("doc_id", "ascending")])
        intersections = _pairwise_intersection_sizes(
            RaggedArray.of_lists(tile["elements"].combine_chunks())
        )
        roots = tile["doc_id"].take(_union_find(intersections, percent))
        return tile.select(["cell", "doc_id"]).append_column("root", roots)

    tiled_sets = members.select("cell", "tile", "doc_id", "hub").join(
        sets.hint("merge"), "doc_id"
    )
    schema = tiled_sets.select(
        "cell", "doc_id", col("doc_id").alias("root")
    ).schema.toNullable()
    return tiled_sets.groupBy("cell", "tile").applyInArrow(cluster_tile, schema)


def _pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return a matrix of intersection sizes. Only the diagonal and upper triangle are valid."""
    num_sets = len(sets.lengths)
    order = np.argsort(sets.values, kind="stable")
    elements = sets.values[order]
    set_ids = sets.rows[order]
    columns = np.cumsum(np.append(True, elements[1:] != elements[:-1]))
    is_dense_column = np.bincount(columns) > MAX_SPARSE_FREQUENCY
    dense_mask = is_dense_column[columns]
    intersections = np.zeros((num_sets, num_sets), np.int32)

    sparse_columns = columns[~dense_mask]
    sparse_set_ids = set_ids[~dense_mask]
    for offset in range(1, min(num_sets, MAX_SPARSE_FREQUENCY)):
        matches = np.flatnonzero(sparse_columns[offset:] == sparse_columns[:-offset])
        pair_indices = (
            sparse_set_ids[matches] * num_sets + sparse_set_ids[matches + offset]
        )
        np.add.at(intersections.ravel(), pair_indices, np.int32(1))

    columns = np.cumsum(is_dense_column)[columns[dense_mask]] - 1
    set_ids = set_ids[dense_mask]
    for start in range(0, is_dense_column.sum(), DENSE_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + DENSE_COLUMNS]))
        incidence = np.zeros((num_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        np.add(
            intersections,
            incidence @ incidence.T,
            out=intersections,
            dtype=np.int32,
            casting="unsafe",
        )
    np.fill_diagonal(intersections, sets.lengths)
    return intersections


def _union_find(intersections: np.ndarray, percent: int) -> np.ndarray:
    """Return the smallest index in each set's connected component, using full path compression."""
    sizes = intersections.diagonal().astype(np.int64)
    roots = np.arange(len(sizes))
    for i in range(len(sizes) - 1):
        overlap = intersections[i, i:].astype(np.int64)
        matched_roots = roots[i:][
            100 * overlap >= percent * (sizes[i] + sizes[i:] - overlap)
        ]
        parents = np.arange(len(sizes))
        parents[matched_roots] = matched_roots.min()
        roots = parents[roots]
    return roots
