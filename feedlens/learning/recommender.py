"""Recommend the feeds that each user is most likely to subscribe to next.

Users are assigned to cohorts by the minimum hash of their feed URLs, once per hash function, so
two users share a cohort with probability equal to the Jaccard similarity of their subscriptions
(MinHash clustering; Das et al., 2007). A feed's score is its highest share of the follows in any
of the user's cohorts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from feedlens.learning.models import Model, report_evaluation
from feedlens.network.follows import follows
from feedlens.operators.groups import WHOLE_TABLE, GroupSpec
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.ranking import top_n_per_group
from feedlens.sources.tables import read_table
from feedlens.storage.scratch import materialize, resolve_output_folder

FOLLOW_KEYS = ["user_id", "feed_url"]
NUM_RECOMMENDATIONS = 10
MIN_FOLLOWS_TO_HOLD_OUT = 5

NUM_COHORT_SPLITS = 12
# Global cohort that every user also belongs to. It is the fallback for users with no similar
# users, and is down-weighted because it carries no information about individual preferences.
EVERYONE, WEIGHT_OF_EVERYONE = 0, 0.5
# Pseudo-count added to each cohort's total follows, which discounts shares in small cohorts.
PRIOR_FOLLOWS = 50


@dataclass(frozen=True)
class FeedRecommender(Model):
    """MinHash recommender that stores a ranked list of feeds for each cohort.

    `addresses` maps each feed_url to an integer ID, `address`, in descending order of popularity.
    `favourites` holds the `share` and `rank` of each `address` in each cohort (`circle`). Every
    follow is counted once per hash function, so neither training nor inference generates pairs of
    a user's feeds or of a feed's followers.
    """

    addresses: DataFrame
    favourites: DataFrame

    @classmethod
    def fit(cls, follows_df: DataFrame) -> FeedRecommender:
        """Fit the model on all rows of a DataFrame produced by `follows`."""
        followers_df = follows_df.groupBy("feed_url").count()
        indexed_df = WHOLE_TABLE.numbered(
            followers_df, [desc("count"), "feed_url"], "address"
        )
        url_index_df = materialize(indexed_df.drop("count"))
        cohort_follows_df = explode_cohorts(
            follows_df.join(url_index_df, "feed_url"), follows_df
        )
        counts_df = materialize(cohort_follows_df.groupBy("circle", "address").count())
        order_by = [desc("count"), "address"]
        ranked_df = GroupSpec.measured(counts_df, "circle").numbered(
            counts_df, order_by, "rank"
        )
        totals_df = counts_df.groupBy("circle").agg(F.sum("count").alias("volume"))
        weight = when(col("circle") == EVERYONE, WEIGHT_OF_EVERYONE).otherwise(1.0)
        share = (weight * col("count") / (col("volume") + PRIOR_FOLLOWS)).alias("share")
        joined_df = join_group_aggregates(ranked_df, totals_df, ["circle"])
        return cls(url_index_df, joined_df.select("circle", "rank", "address", share))

    def candidates(
        self, follows_df: DataFrame, limit: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return user_id, address and `score` for each user's candidate feeds.

        For a user with n follows, at least `limit` of a cohort's top n + `limit` feeds are new.
        They outrank any feed whose score comes from further down that cohort's list, so pruning
        the rest leaves the final result exact.
        """
        ranks_df = explode_cohorts(
            _candidate_ranks(follows_df, limit, "rank"), follows_df
        )
        matches_df = ranks_df.join(self.favourites, ["circle", "rank"])
        scores_df = matches_df.groupBy("user_id", "address").agg(
            F.max("share").alias("score")
        )
        already_followed_df = follows_df.join(self.addresses, "feed_url")
        return scores_df.join(already_followed_df, ["user_id", "address"], "left_anti")

    def popular(
        self, follows_df: DataFrame, limit: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return user_id and feed_url of the `limit` most popular feeds new to each user."""
        top_df = _candidate_ranks(follows_df, limit, "address").join(
            self.addresses, "address"
        )
        unfollowed_df = top_df.join(follows_df, FOLLOW_KEYS, "left_anti")
        return top_n_per_group(unfollowed_df, ["user_id"], ["address"], limit).select(
            *FOLLOW_KEYS
        )

    def recommend(
        self, follows_df: DataFrame, limit: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return the top `limit` feeds each user doesn't follow, breaking ties by popularity.

        Cohorts depend only on a user's own follows, so this also works for users unseen in
        training.
        """
        candidates_df = self.candidates(follows_df, limit)
        top_df = top_n_per_group(
            candidates_df, ["user_id"], [desc("score"), "address"], limit
        )
        with_urls_df = top_df.join(self.addresses, "address")
        return with_urls_df.select("user_id", "position", "feed_url", "score")


def explode_cohorts(df: DataFrame, follows_df: DataFrame) -> DataFrame:
    """Repeat each row once per cohort (`circle`) of its user_id, based on that user's follows."""
    min_hashes = (
        F.min(xxhash64(lit(seed), "feed_url")) for seed in range(NUM_COHORT_SPLITS)
    )
    cohorts_df = follows_df.groupBy("user_id").agg(
        array(lit(EVERYONE), *min_hashes).alias("circle")
    )
    return join_group_aggregates(df, cohorts_df, ["user_id"]).withColumn(
        "circle", explode("circle")
    )


def split_leave_last_out(follows_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets, holding out the latest follow of each user with enough."""
    latest_df = follows_df.groupBy("user_id").agg(
        when(count("*") >= MIN_FOLLOWS_TO_HOLD_OUT, F.max("feed_id")).alias("newest")
    )
    joined_df = materialize(join_group_aggregates(follows_df, latest_df, ["user_id"]))
    is_latest = col("feed_id").eqNullSafe(col("newest"))
    return joined_df.where(~is_latest).drop("newest"), joined_df.where(is_latest).drop(
        "newest"
    )


def recommend_feeds(
    feeds_df: DataFrame, model_dir: str, limit: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Train on a leave-last-out split, save the model, and return its recommendations.

    The evaluation reports the hit rate on the held-out follows against a popularity baseline.
    """
    train_df, test_df = split_leave_last_out(follows(feeds_df))
    model = FeedRecommender.fit(train_df).save(model_dir)
    recommendations_df = materialize(model.recommend(train_df, limit))

    recs_by_metric = {
        "hit_rate": recommendations_df,
        "popularity_hit_rate": model.popular(train_df, limit),
    }
    for metric, recs_df in recs_by_metric.items():
        test_df = test_df.join(
            recs_df.select(*FOLLOW_KEYS, lit(1.0).alias(metric)), FOLLOW_KEYS, "left"
        )
    hit_rates = (avg(metric).alias(metric) for metric in recs_by_metric)
    metrics_df = test_df.fillna(0, list(recs_by_metric)).agg(
        count("*").alias("users"), *hit_rates
    )
    report_evaluation(metrics_df, model_dir)
    return recommendations_df


def _candidate_ranks(follows_df: DataFrame, limit: int, output_col: str) -> DataFrame:
    """Generate ranks 1 to n + `limit` for each user with n follows.

    The first follow emits ranks 1 to `limit` + 1, and each later follow emits one more.
    """
    numbered_df = GroupSpec.measured(follows_df, "user_id").numbered(
        follows_df, ["feed_id"], "number"
    )
    last_rank = col("number") + limit
    first_rank = when(col("number") == 1, 1).otherwise(last_rank)
    return numbered_df.select(
        "user_id", explode(sequence(first_rank, last_rank)).alias(output_col)
    )


def run_feed_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a recommender on the subscriptions and return the top ten feeds for each user."""
    feeds_df = read_table(spark, data_dir, "feeds")
    return recommend_feeds(
        feeds_df, resolve_output_folder(spark, "recommender", output_dir)
    )
