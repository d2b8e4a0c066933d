"""Exact shelf similarity join that avoids comparing every pair with a shared address.

This is a prefix-filter join (Xiao, Wang, Lin and Yu, 2008). With every shelf sorted from its
rarest address to its most popular, similar shelves must share an address in their prefixes. The
most popular addresses, which would cause a quadratic blowup, therefore never generate candidates.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    least,
    lit,
    struct,
    xxhash64,
)

from feedlens.network.shelves import (
    SUMMARY_COLUMNS,
    Shelves,
    meets_jaccard_threshold,
    has_sufficient_overlap,
)
from feedlens.operators.blocks import blocked_join, add_column_suffix
from feedlens.operators.components import symmetrize_edges
from feedlens.operators.groups import RunningAggregate, total
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.ranking import top_n_per_group
from feedlens.storage.scratch import materialize

# Two 64-bit hashes that identify the suffix of a sorted shelf after a given address.
SUFFIX_HASH_COLUMNS = ("rest_high", "rest_low")


class SuffixGraph(NamedTuple):
    """A compressed similarity graph with edges between groups of shelves instead of single shelves.

    A `tail` identifies a suffix group: all shelves of one size that are equal from some address
    onward. `members` maps each group to its shelves, with their `size` and the suffix length
    `left`. `links` has an edge from `tail` to `other` when all shelves of the first group are
    similar to those of the second. Exactly one edge connects any two similar shelves.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(shelves: Shelves, threshold: Fraction) -> DataFrame:
    """Return all pairs of distinct shelves with similarity at or above `threshold`."""
    prefixes = _build_prefix_index(shelves, threshold)
    return shelves.verified(_join_prefixes(prefixes, prefixes, threshold), threshold)


def find_spanning_pairs(shelves: Shelves, threshold: Fraction) -> DataFrame:
    """Return a subset of `find_similar_pairs` that has the same connected components.

    Among shelves that share a suffix, the smallest is similar to every similar shelf whose first
    match with one of the others is at the start of that suffix. It can therefore represent the
    group, so a cluster of near-duplicates yields one edge per shelf instead of one per pair.
    """
    prefixes = _build_prefix_index(shelves, threshold)
    representatives = top_n_per_group(
        prefixes, ["address", *SUFFIX_HASH_COLUMNS], ["size", "shelf"], 1
    )
    return shelves.verified(
        _join_prefixes(materialize(representatives), prefixes, threshold), threshold
    )


def build_suffix_graph(shelves: Shelves, threshold: Fraction) -> SuffixGraph:
    """Encode `find_similar_pairs` as edges between suffix groups, so near-duplicates take few rows.

    Scanning the addresses that two similar shelves share from most popular to rarest, there is
    one at which the overlap first meets the threshold. The suffixes starting there are linked.
    """

    def is_minimal_overlap(size_sum: Column) -> Column:
        shared = col("left")
        union_size = size_sum - col("left")
        return meets_jaccard_threshold(
            shared, union_size, threshold
        ) & ~meets_jaccard_threshold(shared - 1, union_size + 1, threshold)

    def suffix_key(shelf_column: str) -> Column:
        return struct(col(shelf_column).alias("shelf"), "address")

    prefixes = _build_prefix_index(shelves, threshold)
    keys = ["address", *SUFFIX_HASH_COLUMNS, "size"]
    suffix_groups = prefixes.groupBy(*keys).agg(
        F.min("shelf").alias("first"), count("*").alias("shelves")
    )
    members = materialize(
        join_group_aggregates(prefixes, suffix_groups, keys).withColumn(
            "tail", suffix_key("first")
        )
    )
    representatives = members.where("shelf = first")

    shared_addresses = shelves.overlaps(
        _join_prefixes(representatives, representatives, threshold), threshold
    )
    ranked = shelves.groups("shelf_a", "shelf_b").numbered(
        shared_addresses, _popularity_order(), "left"
    )
    cross_group_edges = ranked.where(is_minimal_overlap(col("sizes"))).select(
        suffix_key("shelf_a").alias("tail"), suffix_key("shelf_b").alias("other")
    )
    self_loops = representatives.where("shelves > 1").where(
        is_minimal_overlap(2 * col("size"))
    )
    symmetric_edges = symmetrize_edges(cross_group_edges, "tail", "other")
    links = materialize(symmetric_edges.union(self_loops.select("tail", "tail")))
    linked_members = members.select("tail", "shelf", "size", "left").join(
        links, "tail", "left_semi"
    )
    return SuffixGraph(materialize(linked_members), links)


def _popularity_order() -> list[Column]:
    return [desc("followers"), desc("address")]


def _build_prefix_index(shelves: Shelves, threshold: Fraction) -> DataFrame:
    """Return each shelf's prefix: the addresses that can be its first match with a similar shelf.

    `left` is the suffix length including the address itself, an upper bound on the overlap from
    that position onward.
    """
    items = shelves.contents.join(shelves.summaries, "shelf").where("followers > 1")
    ranked = (
        shelves.groups("shelf")
        .before(
            items,
            _popularity_order(),
            left=total(lit(1)),
            **{
                name: RunningAggregate(xxhash64(lit(name), "address"), bit_xor)
                for name in SUFFIX_HASH_COLUMNS
            },
        )
        .withColumn("left", col("left") + 1)
    )
    return materialize(
        ranked.where(meets_jaccard_threshold(col("left"), col("size"), threshold))
    )


def _join_prefixes(
    smaller: DataFrame, larger: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join prefix rows on address, keeping pairs whose suffixes are long enough to meet `threshold`."""
    suffix_length = col("left")
    columns = ["address", "left", *SUMMARY_COLUMNS]
    can_match_same_size = meets_jaccard_threshold(
        suffix_length, 2 * col("size") - suffix_length, threshold
    )
    return blocked_join(
        add_column_suffix(
            smaller.where(can_match_same_size).select(*columns), "_a", ["address"]
        ),
        add_column_suffix(larger.select(*columns), "_b", ["address"]),
        ["address"],
    ).where(has_sufficient_overlap(least("left_a", "left_b"), threshold))
