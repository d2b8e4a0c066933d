"""Predict which entries users will star.

Most of the signal comes from the subscription: the user's star rate overall, in the category and
in the feed, and the star rate of the same feed URL across users. A logistic regression combines
these rates. It is fitted on per-feed counts, so its iterations never scan the entries. Title
words then adjust the log odds. The change time is excluded because starring updates it, which
would leak the label.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnull,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    struct,
    xxhash64,
)

from feedlens.functions.times import timestamp_literal
from feedlens.learning.bayes import explode_distinct_words
from feedlens.learning.models import Model, report_evaluation
from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.tasks import create_local_df
from feedlens.plans.lookups import get_labelled_feeds
from feedlens.sources.tables import read_tables
from feedlens.storage.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

TRAINING_END = datetime(2024, 10, 1, tzinfo=timezone.utc)

# Feature name -> (grouping keys, prior rate to smooth toward, prior weight in entries).
RATE_FEATURES = {
    "address_rate": (("feed_url",), "overall_rate", 50),
    "user_rate": (("user_id",), "overall_rate", 10),
    "category_rate": (("user_id", "label"), "user_rate", 25),
    "feed_rate": (("feed_id",), "category_rate", 25),
}

# One in this many entries is held out of the rate features that the regression is fitted on.
VALIDATION_FOLDS = 4

# Number of pseudo-observations added to the regression, each starred at exactly its feed's rate.
PRIOR_VALIDATION_SAMPLES = 100

# Minimum effect size, in standard errors, for a word to be included in the model.
MIN_WORD_SIGNIFICANCE = 3.5

# Learned parameters are rounded so that results don't depend on floating-point summation order.
DECIMALS = 4

# Keeps the log odds finite for a user who stars everything or nothing.
EPSILON = 1e-9


@dataclass(frozen=True)
class StarModel(Model):
    """Star log odds per feed, a default for unseen feeds, and a `shift` per significant word."""

    feed_odds: DataFrame
    default_odds: DataFrame
    word_shifts: DataFrame

    @classmethod
    def fit(
        cls, entries_df: DataFrame, feeds_df: DataFrame, categories_df: DataFrame
    ) -> StarModel:
        """Fit the model on entries whose starred status is final."""
        is_validation = pmod(xxhash64("id"), lit(VALIDATION_FOLDS)) == 0
        counts_df, totals = materialize_with_metrics(
            entries_df.groupBy("feed_id")
            .agg(
                count("*").alias("entries"),
                count_if("starred").alias("stars"),
                count_if(is_validation).alias("check_entries"),
                count_if(is_validation & col("starred")).alias("check_stars"),
            )
            .join(get_labelled_feeds(feeds_df, categories_df), "feed_id", "full")
            .fillna(0, ["entries", "stars", "check_entries", "check_stars"])
            .drop("title", "site_url"),
            feeds=count("*"),
            **{name: F.sum(name) for name in ("entries", "stars")},
        )
        totals = {name: total or 0 for name, total in totals.items()}
        overall_rate = lit((totals["stars"] + 1) / (totals["entries"] + 2))
        counts_df = counts_df.withColumn("overall_rate", overall_rate)
        log_odds = (
            _fit_log_odds(counts_df, totals["feeds"]) if totals["feeds"] else lit(0.0)
        )
        feed_odds_df = materialize(
            _add_rate_features(counts_df).select("feed_id", log_odds.alias("odds"))
        )
        default_odds_df = entries_df.sparkSession.range(1, numPartitions=1).select(
            _logit(overall_rate).alias("odds")
        )
        return cls(
            feed_odds_df, default_odds_df, _fit_word_weights(entries_df, feed_odds_df)
        )

    def predict(self, entries_df: DataFrame) -> DataFrame:
        """Return the entries with their predicted `probability` of being starred."""
        words_df = entries_df.select("id", explode_distinct_words("title")).join(
            self.word_shifts, "word"
        )
        shifts_df = words_df.groupBy("id").agg(
            F.sum("shift").cast("double").alias("shift")
        )
        joined_df = entries_df.join(shifts_df, "id", "left").join(
            self.feed_odds, "feed_id", "left"
        )
        feed_log_odds = coalesce("odds", lit(self.default_odds.first().odds))
        log_odds = feed_log_odds + coalesce("shift", lit(0.0))
        return joined_df.select(
            *entries_df.columns, _sigmoid(log_odds).alias("probability")
        )


def predict_stars(
    entries_df: DataFrame,
    feeds_df: DataFrame,
    categories_df: DataFrame,
    model_dir: str,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on entries published before `training_end`, save the model, and score the rest."""
    is_train = col("published_at") < timestamp_literal(training_end)
    model = StarModel.fit(entries_df.where(is_train), feeds_df, categories_df).save(
        model_dir
    )
    scored_df = model.predict(entries_df.where(~is_train | isnull("published_at")))
    is_starred = col("starred").eqNullSafe(True)
    predictions_df, counts = materialize_with_metrics(
        scored_df.select(
            col("id").alias("entry_id"), is_starred.alias("starred"), "probability"
        ),
        entries=count("*"),
        stars=count_if("starred"),
    )
    auc = (
        area_under_roc(predictions_df)
        if 0 < counts["stars"] < counts["entries"]
        else None
    )
    schema = "entries long, stars long, area_under_roc double"
    metrics_df = create_local_df(
        entries_df.sparkSession, [{**counts, "area_under_roc": auc}], schema
    )
    report_evaluation(metrics_df, model_dir)
    return predictions_df


def area_under_roc(predictions_df: DataFrame) -> float:
    """Return the probability that a starred entry outscores an unstarred one; ties count half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return evaluator.evaluate(
        predictions_df.withColumn("label", col("starred").cast("double"))
    )


def _logit(rate: Column) -> Column:
    return log((rate + EPSILON) / (1 - rate + EPSILON))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _add_rate_features(counts_df: DataFrame) -> DataFrame:
    """Add each smoothed rate in RATE_FEATURES to the per-feed counts, as log odds."""
    rates_df = counts_df
    for name, (keys, prior_col, prior_weight) in RATE_FEATURES.items():
        stars, entries = col("stars"), col("entries")
        if keys != ("feed_id",):
            sums = struct(F.sum(stars).alias("stars"), F.sum(entries).alias("entries"))
            rates_df = join_group_aggregates(
                rates_df, counts_df.groupBy(*keys).agg(sums.alias(name)), keys
            )
            stars = col(f"{name}.stars")
            entries = col(f"{name}.entries")
        rates_df = rates_df.withColumn(
            name, (stars + prior_weight * col(prior_col)) / (entries + prior_weight)
        )
    return rates_df.withColumns({name: _logit(col(name)) for name in RATE_FEATURES})


def _fit_log_odds(counts_df: DataFrame, num_feeds: int) -> Column:
    """Fit a logistic regression on the held-out entries and return its log-odds expression.

    The rate features exclude the held-out entries. The fewer of those there are, the more the
    pseudo-observations shrink the prediction toward the feed's own rate.
    """
    train_counts = {
        name: col(name) - col(f"check_{name}") for name in ("entries", "stars")
    }
    entries = col("check_entries") + PRIOR_VALIDATION_SAMPLES / num_feeds
    stars = col("check_stars") + PRIOR_VALIDATION_SAMPLES / num_feeds * _sigmoid(
        col("feed_rate")
    )
    weighted_labels = posexplode(array(entries - stars, stars)).alias("label", "weight")
    examples_df = _add_rate_features(counts_df.withColumns(train_counts)).select(
        *RATE_FEATURES, weighted_labels
    )
    assembler = VectorAssembler(inputCols=list(RATE_FEATURES), outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    model = regression.fit(
        assembler.transform(materialize(examples_df.where("weight > 0")))
    )
    params = (model.intercept, *model.coefficients)
    intercept, *weights = (round(float(param), DECIMALS) for param in params)
    return sum(
        (col(name) * weight for name, weight in zip(RATE_FEATURES, weights)),
        lit(intercept),
    )


def _fit_word_weights(entries_df: DataFrame, feed_odds_df: DataFrame) -> DataFrame:
    """Estimate each title word's log-odds shift with one Newton step on the feed residuals."""
    expected = _sigmoid(col("odds"))
    residual = F.sum(col("starred").eqNullSafe(True).cast("double") - expected)
    variance = F.sum(expected * (1 - expected)) + MIN_WORD_SIGNIFICANCE**2
    return (
        entries_df.join(feed_odds_df, "feed_id")
        .select("starred", "odds", explode_distinct_words("title"))
        .groupBy("word")
        .agg(
            (residual / variance).cast(f"decimal(16, {DECIMALS})").alias("shift"),
            F.round(F.abs(residual) / sqrt(variance), DECIMALS).alias("significance"),
        )
        .where(col("significance") >= MIN_WORD_SIGNIFICANCE)
        .drop("significance")
    )


def run_star_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical stars and predict how likely each newer entry is to be starred."""
    tables = read_tables(spark, data_dir, "entries", "feeds", "categories")
    return predict_stars(
        *tables, resolve_output_folder(spark, "star-model", output_dir)
    )
