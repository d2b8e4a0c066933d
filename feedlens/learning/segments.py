"""Segment users by the topic distribution of their subscriptions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    zip_with,
)

from feedlens.functions.arrays import argmax
from feedlens.learning.models import Model
from feedlens.learning.topics import get_top_topics
from feedlens.operators.kmeans import fit_kmeans
from feedlens.operators.tasks import create_local_df
from feedlens.plans.lookups import get_labelled_feeds
from feedlens.sources.tables import read_tables
from feedlens.storage.scratch import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)

SEGMENT_COUNT = 8
SEGMENT_SCHEMA = (
    "user_id long, topic_feeds long, segment int, segment_topic string, distance double"
)


@dataclass(frozen=True)
class SegmentModel(Model):
    """K-means model of user segments.

    `centres` has one row per segment, with the `topics` and the centroid (`centre`) of its
    members' topic shares.
    """

    centres: DataFrame

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, num_segments: int = SEGMENT_COUNT
    ) -> SegmentModel:
        """Cluster users by topic distribution with k-means, given rows of user_id and label."""
        topics, centroids = get_top_topics(labelled_df), []
        if not _filter_by_topics(labelled_df, topics).isEmpty():
            shares_df, num_users = materialize_with_count(
                _compute_topic_shares(labelled_df, topics)
            )
            features_df = shares_df.withColumn("features", array_to_vector("mix"))
            centroids = fit_kmeans(
                features_df, "user_id", num_users, k=num_segments
            ).clusterCenters()
        rows = [
            {"segment": segment_id, "topics": topics, "centre": centroid.tolist()}
            for segment_id, centroid in enumerate(centroids)
        ]
        schema = "segment int, topics array<string>, centre array<double>"
        return cls(create_local_df(labelled_df.sparkSession, rows, schema).coalesce(1))

    def assign(self, labelled_df: DataFrame) -> DataFrame:
        """Return each user's nearest segment, its top topic and squared distance to its mean."""
        centroids = sorted(self.centres.collect())
        if not centroids:
            return create_local_df(labelled_df.sparkSession, [], SEGMENT_SCHEMA)
        topics = centroids[0].topics
        neg_distances = [-_squared_distance(lit(row.centre)) for row in centroids]
        assigned_df = _compute_topic_shares(labelled_df, topics).withColumn(
            "segment", argmax(neg_distances)
        )
        mean_shares = [avg(col("mix")[index]) for index in range(len(topics))]
        segment_stats_df = assigned_df.groupBy("segment").agg(
            array(*mean_shares).alias("mean"),
            get(lit(topics), argmax(mean_shares)).alias("segment_topic"),
        )
        distance = _squared_distance(col("mean")).alias("distance")
        joined_df = assigned_df.join(broadcast(segment_stats_df), "segment", "left")
        return joined_df.select(
            "user_id", "topic_feeds", "segment", "segment_topic", distance
        )


def segment_readers(
    feeds_df: DataFrame, categories_df: DataFrame, model_dir: str
) -> DataFrame:
    """Train and save the model, then assign a segment to every user with a feed in a top topic."""
    labelled_df = materialize(
        get_labelled_feeds(feeds_df, categories_df).select("user_id", "label")
    )
    return SegmentModel.fit(labelled_df).save(model_dir).assign(labelled_df)


def _filter_by_topics(labelled_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    return labelled_df.where(isnotnull("user_id") & col("label").isin(*topics))


def _compute_topic_shares(labelled_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    shares = (count_if(col("label") == topic) / count("*") for topic in topics)
    by_user = _filter_by_topics(labelled_df, topics).groupBy("user_id")
    return by_user.agg(count("*").alias("topic_feeds"), array(*shares).alias("mix"))


def _squared_distance(point: Column) -> Column:
    squared_diffs = zip_with("mix", point, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def run_reader_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by the topics they follow."""
    feeds_df, categories_df = read_tables(spark, data_dir, "feeds", "categories")
    return segment_readers(
        feeds_df,
        categories_df,
        resolve_output_folder(spark, "segment-model", output_dir),
    )
