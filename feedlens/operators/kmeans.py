"""Deterministic wrappers around MLlib's k-means that are less prone to poor local optima."""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from feedlens.operators.tasks import MAX_TASKS

SEED = 1
POINTS_PER_TASK = 200_000
MIN_TASKS = 8

CELLS_PER_CLUSTER = 3
CELL_ITERATIONS = 6


def fit_kmeans(
    points: DataFrame, key_col: str, num_points: int, **kmeans_params: int
) -> KMeansModel:
    """Fit k-means to the `features` of `num_points` rows, uniquely identified by `key_col`.

    MLlib's random initialisation depends on partitioning and row order, even with a fixed seed,
    so the rows are first repartitioned and sorted deterministically.
    """
    num_partitions = min(max(ceil(num_points / POINTS_PER_TASK), MIN_TASKS), MAX_TASKS)
    training_df = (
        points.select(key_col, "features")
        .repartition(num_partitions, key_col)
        .sortWithinPartitions(key_col)
    )
    return KMeans(seed=SEED, **kmeans_params).fit(training_df)


def assign_clusters(
    points: DataFrame, key_col: str, num_points: int, num_clusters: int
) -> DataFrame:
    """Add a zero-based `cluster` column to `points`.

    Plain k-means often splits one true cluster and merges two others. To reduce that risk, this
    over-clusters the points into cells and then merges the nearest cells.
    """
    model = fit_kmeans(
        points,
        key_col,
        num_points,
        k=CELLS_PER_CLUSTER * num_clusters,
        maxIter=CELL_ITERATIONS,
    )
    cell_to_cluster = _merge_cells(
        model.clusterCenters(), model.summary.clusterSizes, num_clusters
    )
    cluster = get(lit(cell_to_cluster), col("prediction")).alias("cluster")
    return model.transform(points).select(*points.columns, cluster)


def _merge_cells(
    centroids: list[np.ndarray], sizes: list[int], num_clusters: int
) -> list[int]:
    """Return each cell's cluster, merging by minimum added variance (Ward linkage; Ward, 1963)."""
    clusters = {
        (cell,): (centroid, max(sizes[cell], 1))
        for cell, centroid in enumerate(centroids)
    }

    def added_variance(pair: tuple) -> float:
        (centroid_a, size_a), (centroid_b, size_b) = map(clusters.get, pair)
        return np.sum((centroid_a - centroid_b) ** 2) * (
            size_a * size_b / (size_a + size_b)
        )

    while len(clusters) > num_clusters:
        first, second = min(combinations(clusters, 2), key=added_variance)
        pair_centroids, weights = zip(clusters.pop(first), clusters.pop(second))
        clusters[first + second] = np.average(
            pair_centroids, axis=0, weights=weights
        ), sum(weights)
    cell_to_cluster = {
        cell: cluster_id for cluster_id, cells in enumerate(clusters) for cell in cells
    }
    return [cell_to_cluster[cell] for cell in range(len(centroids))]
