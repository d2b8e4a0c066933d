"""Approximate shelf similarity join using MinHash LSH, at a fixed cost per shelf for any threshold.

In each band, a shelf's signature is its two addresses with the lowest hashes (Broder, 1997), and
shelves with the same signature become candidate pairs. Popular signatures create hot buckets.
Similar shelves also share a third address, so splitting those buckets by it does not reduce recall.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from feedlens.network.follows import max_small_shelf_size
from feedlens.network.shelves import MIN_SHARED_ADDRESSES, SUMMARY_COLUMNS, Shelves
from feedlens.operators.blocks import blocked_self_join
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.ranking import top_n_per_group
from feedlens.storage.scratch import materialize

# At a threshold of 0.3, the worst-case pair (3 shared of 10) collides in 1 band in 15. So 40 bands
# miss at most about 6% of those, and far fewer in practice, as small shelves also collide across bands.
NUM_BANDS = 40

# Buckets with more shelves than this are split before the self-join.
HOT_BUCKET_THRESHOLD = 64


def find_approx_similar_pairs(shelves: Shelves, threshold: Fraction) -> DataFrame:
    """Return most pairs of distinct shelves at or above `threshold`, with no false positives."""
    bucketed = materialize(
        _assign_buckets(
            materialize(compute_band_pairs(shelves)), _filter_shared_addresses(shelves)
        )
    )
    return shelves.verified(blocked_self_join(bucketed, ["bucket"]), threshold)


def compute_band_pairs(shelves: Shelves) -> DataFrame:
    """Return each shelf's summary with every address pair `a` < `b` that is a band's signature.

    Shelves too large to collect into one row are first reduced to the two lowest-hashing
    addresses per band.
    """
    shelf_addresses = _filter_shared_addresses(shelves).join(shelves.summaries, "shelf")
    max_size = max_small_shelf_size(shelf_addresses.sparkSession)
    if shelves.largest > max_size:
        banded = shelf_addresses.where(col("size") > max_size).withColumn(
            "band", explode(_band_ids())
        )
        band_minima = top_n_per_group(
            banded, ["shelf", "band"], [xxhash64("band", "address")], 2
        )
        shelf_addresses = shelf_addresses.where(col("size") <= max_size).union(
            band_minima.select(*shelf_addresses.columns)
        )
    return (
        shelf_addresses.groupBy(*SUMMARY_COLUMNS)
        .agg(collect_set("address").alias("addresses"))
        .where(size("addresses") >= MIN_SHARED_ADDRESSES)
        .select(*SUMMARY_COLUMNS, explode(_min_hash_pairs("addresses")).alias("pair"))
        .selectExpr(*SUMMARY_COLUMNS, "pair[0] as a", "pair[1] as b")
    )


def _filter_shared_addresses(shelves: Shelves) -> DataFrame:
    return shelves.contents.where("followers > 1").drop("followers")


def _band_ids() -> Column:
    return sequence(lit(1), lit(NUM_BANDS))


def _min_hash_pairs(array_column: str) -> Column:
    """Return the two lowest-hashing array elements of each band, as distinct sorted pairs."""

    def band_signature(band: Column) -> Column:
        hashed = transform(
            array_column, lambda x: struct(xxhash64(band, x), x.alias("one"))
        )
        return sort_array(F.slice(sort_array(hashed), 1, 2).getField("one"))

    return array_distinct(transform(_band_ids(), band_signature))


def _assign_buckets(band_pairs: DataFrame, shelf_addresses: DataFrame) -> DataFrame:
    """Return each shelf's summary with its LSH `bucket`s, dropping pairs unique to one shelf.

    Buckets are keyed by address pair, or by address triple if the pair is a hot key.
    """
    bucket_sizes = (
        band_pairs.groupBy("a", "b")
        .agg(count("*").alias("members"))
        .where("members > 1")
    )
    collisions = join_group_aggregates(band_pairs, bucket_sizes, ["a", "b"])
    is_hot_bucket = col("members") > HOT_BUCKET_THRESHOLD
    by_pair = collisions.where(~is_hot_bucket).select(
        *SUMMARY_COLUMNS, xxhash64("a", "b").alias("bucket")
    )
    by_triple = (
        collisions.where(is_hot_bucket)
        .join(shelf_addresses, "shelf")
        .where("address not in (a, b)")
        .select(
            *SUMMARY_COLUMNS,
            xxhash64(sort_array(array("a", "b", "address"))).alias("bucket"),
        )
    )
    return by_pair.unionByName(by_triple.distinct())
