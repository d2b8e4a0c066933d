"""Co-clustering of bipartite graphs: both sides share one set of clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, Normalizer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt

from feedlens.functions.arrays import argmax
from feedlens.operators.bipartite import LEFT, RIGHT, BipartiteGraph
from feedlens.operators.kmeans import assign_clusters
from feedlens.storage.scratch import materialize, materialize_with_metrics

POWER_ITERATIONS = 6
EXTRA_DIMENSIONS = 3


def spectral_clusters(graph: BipartiteGraph, num_clusters: int) -> DataFrame:
    """Return `node`, `degree` and a zero-based `cluster` for each left node.

    Subspace iteration approximates the graph's leading singular vectors: random vectors are
    repeatedly averaged over neighbours until the nodes of a dense region align. Degrees are
    regularised by adding the mean degree, which stops small peripheral groups from dominating
    those vectors (Qin and Rohe, 2013). k-means then clusters the normalised embeddings.
    """
    if graph.node_counts[LEFT] < 2 or num_clusters < 2:
        return graph.nodes(LEFT).withColumn("cluster", lit(0))
    axis_cols = [f"axis_{i}" for i in range(num_clusters + EXTRA_DIMENSIONS)]
    mean_degrees = {
        side: graph.edge_count / count for side, count in graph.node_counts.items()
    }
    regularized_degrees = {
        side: col("degree") + mean for side, mean in mean_degrees.items()
    }

    def scale_vectors(vectors: DataFrame, factor: Column) -> DataFrame:
        scaled_exprs = (f"{axis} * factor as {axis}" for axis in axis_cols)
        return vectors.withColumn("factor", factor).selectExpr(
            "node", "degree", *scaled_exprs
        )

    random_init = {
        axis: expr(f"xxhash64('{axis}', node) / pow(2, 63)") for axis in axis_cols
    }
    vectors = scale_vectors(
        graph.nodes(LEFT).withColumns(random_init), 1 / sqrt(regularized_degrees[LEFT])
    )
    for _ in range(POWER_ITERATIONS):
        right_vectors = scale_vectors(
            graph.neighbour_sums(vectors, LEFT), 1 / regularized_degrees[RIGHT]
        )
        vectors = scale_vectors(
            graph.neighbour_sums(right_vectors, RIGHT), 1 / regularized_degrees[LEFT]
        )
    vectors = materialize(scale_vectors(vectors, sqrt(regularized_degrees[LEFT])))

    stages = [
        VectorAssembler(inputCols=axis_cols, outputCol="vector"),
        PCA(k=num_clusters, inputCol="vector", outputCol="leading"),
        StandardScaler(inputCol="leading", outputCol="whitened"),
        Normalizer(inputCol="whitened", outputCol="features"),
    ]
    embeddings = Pipeline(stages=stages).fit(vectors).transform(vectors)
    clustered_df = assign_clusters(
        embeddings, "node", graph.node_counts[LEFT], num_clusters
    )
    return clustered_df.select("node", "degree", "cluster")


def assign_clusters_by_modularity(
    graph: BipartiteGraph, labels: DataFrame, side: str, num_clusters: int
) -> DataFrame:
    """Given cluster `labels` for `side`, cluster the opposite side to maximise modularity.

    Each node is assigned to the cluster where its edge count most exceeds the count expected by
    chance (Barber, 2007).
    """
    count_cols = [f"in_{i}" for i in range(num_clusters)]
    one_hot = (f"bigint(cluster = {i}) as {name}" for i, name in enumerate(count_cols))
    edge_counts, volumes = materialize_with_metrics(
        graph.neighbour_sums(labels.selectExpr("node", "degree", *one_hot), side),
        **{name: F.sum(name) for name in count_cols},
    )
    expected_shares = {
        name: (volumes[name] or 0) / max(graph.edge_count, 1) for name in count_cols
    }
    gains = [
        expr(f"if({n} > 0, {n} - degree * {expected_shares[n]}d, null)")
        for n in count_cols
    ]
    return edge_counts.select("node", "degree", argmax(gains).alias("cluster"))
