"""Shelves (the set of addresses each user follows), prepared for similarity joins.

Similarity is the Jaccard index: the size of two shelves' intersection divided by that of their
union. Identical shelves are deduplicated before comparison, so a starter pack that a third of all
users left unchanged costs as much as one shelf.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from feedlens.network.follows import FollowGraph, follows, set_fingerprint
from feedlens.operators.blocks import blocked_join, add_column_suffix
from feedlens.operators.groups import GroupSpec, max_group_rows
from feedlens.operators.joins import join_group_aggregates
from feedlens.storage.scratch import materialize, materialize_with_metrics

MIN_SHARED_ADDRESSES = 3

# Each shelf is hashed into a bitmap of these 64-bit words, which prunes most candidate pairs.
BITMAP_COLUMNS = ("bits_0", "bits_1")
SUMMARY_COLUMNS = ("shelf", "size", *BITMAP_COLUMNS)


def meets_jaccard_threshold(
    shared: Column, union_size: Column, threshold: Fraction
) -> Column:
    """Check the minimum overlap and the Jaccard threshold, using integer arithmetic to avoid rounding."""
    return (shared >= MIN_SHARED_ADDRESSES) & (
        shared * threshold.denominator >= union_size * threshold.numerator
    )


def has_sufficient_overlap(shared: Column, threshold: Fraction) -> Column:
    """Apply `meets_jaccard_threshold` to two shelves of sizes `size_a` and `size_b`."""
    return meets_jaccard_threshold(
        shared, col("size_a") + col("size_b") - shared, threshold
    )


@dataclass(frozen=True)
class Shelves:
    """The distinct shelves of a follow graph. A `shelf` is identified by its minimum user_id.

    `owners` has one row per user: user_id, shelf, its `size` and bitmap, and `copies`, the number
    of users with that shelf.
    """

    graph: FollowGraph
    owners: DataFrame
    largest: int
    most_copies: int

    @classmethod
    def of(cls, feeds: DataFrame) -> Shelves:
        """Build the shelves of all users who follow at least one feed."""
        graph = FollowGraph.of(follows(feeds))
        users = graph.edges.groupBy("user_id").agg(
            count("*").alias("size"),
            set_fingerprint("address").alias("fingerprint"),
            *_bitmap_aggregates(),
        )
        distinct_shelves = users.groupBy("fingerprint").agg(
            F.min("user_id").alias("shelf"), count("*").alias("copies")
        )
        owners, metrics = materialize_with_metrics(
            join_group_aggregates(users, distinct_shelves, ["fingerprint"]).drop(
                "fingerprint"
            ),
            largest=F.max("size"),
            most_copies=F.max("copies"),
        )
        return cls(graph, owners, metrics["largest"] or 0, metrics["most_copies"] or 0)

    @property
    def comparable(self) -> DataFrame:
        """One row of `owners` per shelf that is large enough to meet the minimum overlap."""
        return self.owners.where("user_id = shelf").where(
            col("size") >= MIN_SHARED_ADDRESSES
        )

    @property
    def summaries(self) -> DataFrame:
        """The SUMMARY_COLUMNS of each comparable shelf."""
        return self.comparable.select(*SUMMARY_COLUMNS)

    @property
    def contents(self) -> DataFrame:
        """Rows of shelf, address and followers. Non-representative users are included but unused."""
        return self.graph.edges.withColumnRenamed("user_id", "shelf")

    def overlaps(self, candidate_pairs: DataFrame, threshold: Fraction) -> DataFrame:
        """Return shelf_a, shelf_b, their summed `sizes`, and each shared address with its followers.

        `candidate_pairs` holds two summaries, suffixed '_a' and '_b', and may contain duplicates.
        A pair is only considered where shelf_a is the smaller shelf, whose addresses are then
        looked up. Pairs whose summaries show that they cannot meet `threshold` are pruned.
        """
        # Each differing bit implies at least one address that only one of the shelves contains.
        hamming_distance = sum(
            expr(f"bit_count({word}_a ^ {word}_b)") for word in BITMAP_COLUMNS
        )
        size_sum = col("size_a") + col("size_b")
        max_overlap = least("size_a", shiftright(size_sum - hamming_distance, 1))
        pruned_pairs = (
            candidate_pairs.where(
                "size_a < size_b or (size_a = size_b and shelf_a < shelf_b)"
            )
            .where(has_sufficient_overlap(max_overlap, threshold))
            .select("shelf_a", "shelf_b", size_sum.alias("sizes"))
            .distinct()
        )
        contents_a, contents_b = (
            self.contents.withColumnRenamed("shelf", f"shelf_{side}") for side in "ab"
        )
        return pruned_pairs.join(contents_a, "shelf_a").join(
            contents_b, ["shelf_b", "address"], "left_semi"
        )

    def verified(self, candidate_pairs: DataFrame, threshold: Fraction) -> DataFrame:
        """Return shelf_a, shelf_b, shared and similarity for the candidates that meet `threshold`."""
        shared = col("shared")
        union_size = col("sizes") - col("shared")
        return (
            self.overlaps(candidate_pairs, threshold)
            .groupBy("shelf_a", "shelf_b", "sizes")
            .agg(count("*").alias("shared"))
            .where(meets_jaccard_threshold(shared, union_size, threshold))
            .select(
                "shelf_a", "shelf_b", shared, (shared / union_size).alias("similarity")
            )
        )

    def groups(self, *keys: str) -> GroupSpec:
        """Return a GroupSpec for groups whose row count is bounded by the largest shelf size."""
        return GroupSpec(
            keys, sliced=self.largest > max_group_rows(self.owners.sparkSession)
        )

    def user_pairs(self, pairs: DataFrame) -> DataFrame:
        """Expand verified shelf pairs into user pairs, adding pairs of users with identical shelves."""
        identical_pairs = self.comparable.where("copies > 1").selectExpr(
            "shelf as shelf_a", "shelf as shelf_b", "size as shared", "1d as similarity"
        )
        expanded = pairs.unionByName(identical_pairs)
        for side in ("_a", "_b"):
            owners = add_column_suffix(self.owners.select("shelf", "user_id"), side)
            if self.most_copies**2 > max_group_rows(pairs.sparkSession):
                expanded = blocked_join(materialize(expanded), owners, [f"shelf{side}"])
            else:
                expanded = expanded.join(owners, f"shelf{side}")
        user_columns = ("user_id_a", "user_id_b")
        return expanded.where("shelf_a != shelf_b or user_id_a < user_id_b").select(
            least(*user_columns).alias("user_a"),
            greatest(*user_columns).alias("user_b"),
            "shared",
            "similarity",
        )


def _bitmap_aggregates() -> list[Column]:
    """Return the aggregate expressions for BITMAP_COLUMNS, in which each address sets one bit."""
    bit = pmod(xxhash64("address"), lit(64 * len(BITMAP_COLUMNS))).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    return [
        bit_or(when(floor(bit / 64) == index, mask).otherwise(0)).alias(word)
        for index, word in enumerate(BITMAP_COLUMNS)
    ]
