"""Predict a feed's category from the words in its title and its entries' titles."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    lit,
    md5,
    substring,
    when,
)

from feedlens.functions.text import has_text
from feedlens.learning.bayes import (
    EVIDENCE_SCALE,
    explode_distinct_words,
    predict_class,
    compute_word_evidence,
)
from feedlens.learning.models import Model, report_evaluation
from feedlens.learning.topics import get_top_topics
from feedlens.operators.joins import join_group_aggregates, semi_join
from feedlens.operators.tasks import create_local_df
from feedlens.plans.lookups import get_labelled_feeds
from feedlens.sources.tables import read_tables
from feedlens.storage.scratch import materialize, resolve_output_folder

HOLDOUT_HASH_DIGITS = ("0", "1", "2", "3")


@dataclass(frozen=True)
class CategoryModel(Model):
    """Naive Bayes classifier for feed categories.

    `topics` holds (class, label, prior), with classes numbered by descending frequency.
    `vocabulary` holds each word's evidence per class.
    """

    topics: DataFrame
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train_feeds: DataFrame, entries: DataFrame) -> CategoryModel:
        """Fit on feeds with `feed_id`, `title` and a low-cardinality `label` column."""
        label_counts = (
            train_feeds.groupBy("label")
            .count()
            .orderBy(desc("count"), "label")
            .collect()
        )
        rows = [
            {
                "class": class_id,
                "label": label,
                "prior": int(EVIDENCE_SCALE * log(count)),
            }
            for class_id, (label, count) in enumerate(label_counts)
        ]
        topics = create_local_df(
            train_feeds.sparkSession, rows, "class int, label string, prior long"
        )
        feed_classes = train_feeds.join(topics, "label").select("feed_id", "class")
        labelled_words = join_group_aggregates(
            _distinct_feed_words(train_feeds, entries), feed_classes, ["feed_id"]
        )
        return cls(topics, compute_word_evidence(labelled_words, max(len(rows), 1)))

    def suggest(self, feeds: DataFrame, entries: DataFrame) -> DataFrame:
        """Add a `suggested` label. Feeds with no in-vocabulary words get the majority class."""
        topics = sorted(self.topics.collect())
        if not topics:
            return feeds.withColumn("suggested", lit(None).cast("string"))
        _, labels, priors = zip(*topics)
        predictions = predict_class(
            _distinct_feed_words(feeds, entries), ["feed_id"], self.vocabulary, priors
        )
        suggested = get(lit(list(labels)), coalesce("class", lit(0)))
        classified = feeds.join(predictions, "feed_id", "left")
        return classified.withColumn("suggested", suggested).drop("class")


def is_held_out(feed_url: str) -> Column:
    """Hold out 25% of feed URLs by hash, so none of their subscriptions leak into training."""
    return substring(md5(feed_url), 1, 1).isin(*HOLDOUT_HASH_DIGITS)


def suggest_categories(
    feeds: DataFrame, categories: DataFrame, entries: DataFrame, model_dir: str
) -> DataFrame:
    """Train, save and evaluate a model, and return its suggestions for the held-out feeds.

    The returned `label` is the topic chosen by the feed's owner, if any; it is never trained on.
    """
    labelled_feeds = materialize(
        get_labelled_feeds(feeds, categories).select(
            "feed_id", "title", "feed_url", "label"
        )
    )
    topic = when(col("label").isin(get_top_topics(labelled_feeds)), col("label"))
    valid_feeds = labelled_feeds.where(has_text("feed_url")).withColumn("label", topic)
    train_feeds = valid_feeds.where(~is_held_out("feed_url") & isnotnull("label"))
    model = CategoryModel.fit(train_feeds, entries).save(model_dir)

    suggestions = model.suggest(valid_feeds.where(is_held_out("feed_url")), entries)
    suggestions = materialize(suggestions.select("feed_id", "label", "suggested"))
    is_correct = (col("suggested") == col("label")).cast("double")
    metrics = suggestions.agg(
        F.count("label").alias("feeds"), avg(is_correct).alias("accuracy")
    )
    report_evaluation(metrics, model_dir)
    return suggestions


def _distinct_feed_words(feeds: DataFrame, entries: DataFrame) -> DataFrame:
    """Return distinct (`feed_id`, `word`) pairs, so high-volume feeds aren't overweighted."""
    feed_entries = semi_join(entries, "feed_id", feeds, "feed_id")
    titles = feeds.select("feed_id", "title").union(
        feed_entries.select("feed_id", "title")
    )
    return titles.select("feed_id", explode_distinct_words("title")).distinct()


def run_category_suggestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on user-assigned categories and suggest categories for held-out feeds."""
    tables = read_tables(spark, data_dir, "feeds", "categories", "entries")
    return suggest_categories(
        *tables, resolve_output_folder(spark, "category-model", output_dir)
    )
