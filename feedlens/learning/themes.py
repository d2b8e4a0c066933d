"""Discover themes in starred articles using only their titles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    xxhash64,
    zip_with,
)

from feedlens.functions.arrays import collect_ordered
from feedlens.functions.text import normalize_url
from feedlens.learning.bayes import (
    explode_distinct_words,
    predict_class,
    compute_word_evidence,
)
from feedlens.learning.models import Model
from feedlens.operators.bipartite import BipartiteGraph
from feedlens.operators.coclustering import spectral_clusters
from feedlens.operators.ranking import top_n_per_group
from feedlens.sources.tables import read_tables
from feedlens.storage.scratch import materialize, resolve_output_folder

THEME_COUNT = 12
WORDS_PER_THEME = 10


@dataclass(frozen=True)
class ThemeModel(Model):
    """Topic model with `themes` (theme, top_words) and a `vocabulary` of per-theme evidence."""

    themes: DataFrame
    vocabulary: DataFrame

    @classmethod
    def fit(cls, titles_df: DataFrame, theme_count: int = THEME_COUNT) -> ThemeModel:
        """Fit up to `theme_count` themes on rows of `title` and `source`.

        Titles are too short to show word co-occurrence, so words are pooled by source. Sources
        with similar vocabularies are clustered into a theme, and each word is weighted by how
        much more frequent it is in that theme than elsewhere. No stop word list is needed.
        """
        source_words_df = titles_df.select(
            xxhash64("source").alias("node"), explode_distinct_words("title")
        )
        source_words_df = materialize(source_words_df.distinct())
        with BipartiteGraph(source_words_df.select("node", xxhash64("word"))) as graph:
            clusters_df = materialize(spectral_clusters(graph, theme_count))
        sizes_df = (
            clusters_df.groupBy("cluster").count().orderBy(desc("count"), "cluster")
        )
        cluster_ids = [row.cluster for row in sizes_df.take(theme_count)] or [0]
        theme_id = array_position(lit(cluster_ids), col("cluster")) - 1
        labelled_words_df = source_words_df.join(
            clusters_df.select("node", theme_id.alias("class")), "node"
        )
        vocabulary_df = compute_word_evidence(labelled_words_df, len(cluster_ids))

        weights_df = vocabulary_df.select(
            "word", posexplode(zip_with("counts", "evidence", lambda n, e: n * e))
        ).toDF("word", "theme", "weight")
        top_words_df = top_n_per_group(
            weights_df, ["theme"], [desc("weight"), "word"], WORDS_PER_THEME
        )
        themes_df = top_words_df.groupBy("theme").agg(
            collect_ordered("position", "word").alias("top_words")
        )
        return cls(themes_df, vocabulary_df)

    def mixes(self, starred_df: DataFrame) -> DataFrame:
        """Return each user's `stars` and `share` per theme, given rows of id, user_id and title.

        Each entry is assigned to its most likely theme. Entries with no in-vocabulary word are
        excluded.
        """
        uniform_priors = [0] * max(self.themes.count(), 1)
        words_df = starred_df.select("id", "user_id", explode_distinct_words("title"))
        counts_df = (
            predict_class(words_df, ["id", "user_id"], self.vocabulary, uniform_priors)
            .groupBy("user_id", col("class").alias("theme"))
            .agg(count("*").alias("stars"))
        )
        # The collected list is bounded: it has at most one element per theme.
        theme_stars = collect_list(struct("theme", "stars"))
        return (
            counts_df.groupBy("user_id")
            .agg(theme_stars.alias("mix"), F.sum("stars").alias("all_stars"))
            .select("user_id", "all_stars", inline("mix"))
            .join(broadcast(self.themes), "theme")
            .selectExpr(
                "user_id", "theme", "top_words", "stars", "stars / all_stars as share"
            )
        )


def extract_starred_themes(
    entries_df: DataFrame,
    feeds_df: DataFrame,
    model_dir: str,
    theme_count: int = THEME_COUNT,
) -> DataFrame:
    """Fit and save a model of all starred titles, and return each user's theme distribution."""
    sources_df = feeds_df.select(
        col("id").alias("feed_id"),
        "user_id",
        normalize_url("feed_url").alias("address"),
    )
    source = coalesce(
        "address", col("feed_id").cast("string"), col("id").cast("string")
    )
    starred_df = entries_df.where("starred").join(sources_df, "feed_id", "left")
    starred_df = materialize(
        starred_df.select("id", "user_id", "title", source.alias("source"))
    )
    model = ThemeModel.fit(starred_df, theme_count).save(model_dir)
    return model.mixes(starred_df.where(isnotnull("user_id")))


def run_starred_themes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover the themes in starred titles and return each user's theme distribution."""
    entries_df, feeds_df = read_tables(spark, data_dir, "entries", "feeds")
    return extract_starred_themes(
        entries_df, feeds_df, resolve_output_folder(spark, "theme-model", output_dir)
    )
