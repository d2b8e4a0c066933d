"""Tests for the ML models: held-out quality, edge-case input and save/load consistency."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit, upper

from feedlens.functions.times import timestamp_literal
from feedlens.learning import categories, recommender, segments, stars, themes
from feedlens.learning.models import read_evaluation
from feedlens.learning.topics import get_top_topics
from feedlens.network.follows import follows
from feedlens.plans.lookups import get_labelled_feeds
from feedlens.sources.tables import read_table, read_tables
from tests.comparing import assert_same_rows, collect_rows, query_duckdb
from tests.samples import make_entry, feed, md5, utc, write_tables


def test_recommendations_are_complete_personalized_and_beat_popularity_baseline(
    spark, data_dir, tmp_path
):
    rows = collect_rows(recommender.run_feed_recommender(spark, data_dir, tmp_path))
    recommendations = defaultdict(list)
    subscriptions = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["position"]):
        recommendations[row["user_id"]].append(row)
    oldest_first = """SELECT user_id, feed_url FROM feeds
                      WHERE user_id IS NOT NULL AND feed_url <> '' GROUP BY ALL ORDER BY max(id)"""
    for follow in query_duckdb(data_dir, oldest_first):
        subscriptions[follow["user_id"]].append(follow["feed_url"])
    held_out = {
        user: followed.pop()
        for user, followed in subscriptions.items()
        if len(followed) >= 5
    }
    follower_counts = Counter(
        url for followed in subscriptions.values() for url in followed
    )
    popularity_ranking = sorted(
        follower_counts, key=lambda url: (-follower_counts[url], url)
    )

    assert recommendations.keys() == subscriptions.keys()
    counts = Counter()
    for user, followed in subscriptions.items():
        urls, scores = (
            [row[name] for row in recommendations[user]]
            for name in ("feed_url", "score")
        )
        eligible = [url for url in popularity_ranking if url not in followed]
        assert len(set(urls) & set(eligible)) == len(urls) == min(10, len(eligible))
        assert scores == sorted(scores, reverse=True)
        counts["hit_rate"] += held_out.get(user) in urls
        counts["popularity_hit_rate"] += held_out.get(user) in eligible[:10]
        counts["personal"] += urls != eligible[:10]
    assert counts.pop("personal") > 0
    assert counts["hit_rate"] >= counts["popularity_hit_rate"] or len(held_out) < 100
    rates = {name: hits / len(held_out) for name, hits in counts.items()}
    assert read_evaluation(spark, tmp_path) == pytest.approx(
        {"users": len(held_out), **rates}
    )

    train_df, _ = recommender.split_leave_last_out(
        follows(read_table(spark, data_dir, "feeds"))
    )
    loaded_model = recommender.FeedRecommender.load(spark, tmp_path)
    assert_same_rows(collect_rows(loaded_model.recommend(train_df)), rows)


def make_follows(spark, data_dir, subscriptions):
    user_url_pairs = [
        (user, str(url))
        for user, urls in enumerate(subscriptions)
        for url in sorted(urls)
    ]
    rows = [
        feed(feed_id, user, url=url)
        for feed_id, (user, url) in enumerate(user_url_pairs)
    ]
    return follows(read_table(spark, write_tables(data_dir, {"feeds": rows}), "feeds"))


def group_members_by_circle(follows_df):
    members = defaultdict(set)
    for user, cohort in recommender.explode_cohorts(
        follows_df.select("user_id").distinct(), follows_df
    ).collect():
        members[cohort].add(user)
    return members


def test_recommender_counts_all_follows_and_scales_linearly_with_heavy_user(
    spark, tmp_path
):
    subscriptions = [range(40)] * 5 + [range(30, 100)] * 3 + [range(3000)]
    follower_counts = Counter(str(url) for urls in subscriptions for url in urls)
    follows_df = make_follows(spark, tmp_path, subscriptions)
    model = recommender.FeedRecommender.fit(follows_df).save(tmp_path / "model")
    denominator = (
        follower_counts.total() + recommender.PRIOR_FOLLOWS
    ) / recommender.WEIGHT_OF_EVERYONE
    global_favourites = model.favourites.where(col("circle") == recommender.EVERYONE)
    shares = (
        global_favourites.join(model.addresses, "address")
        .select("feed_url", "share")
        .collect()
    )
    assert sorted(shares) == sorted(
        (url, count / denominator) for url, count in follower_counts.items()
    )
    assert (
        model.favourites.count()
        <= (recommender.NUM_COHORT_SPLITS + 1) * follower_counts.total()
    )
    assert model.candidates(follows_df).count() < follower_counts.total()


def test_recommendations_match_brute_force_scoring(spark, tmp_path, hot_groups):
    rng, prior = Random(0), recommender.PRIOR_FOLLOWS
    topics = [range(40 * (user % 3), 40 * (user % 3) + 45) for user in range(30)]
    subscriptions = [
        {"hot", *map(str, rng.sample(topic, rng.randint(1, 30)))} for topic in topics
    ]
    follower_counts = Counter(url for urls in subscriptions for url in urls)
    follows_df = make_follows(spark, tmp_path, subscriptions)
    model = recommender.FeedRecommender.fit(follows_df).save(tmp_path / "model")

    scores = defaultdict(Counter)
    for cohort, members in group_members_by_circle(follows_df).items():
        counts = Counter(url for user in members for url in subscriptions[user])
        weight = recommender.WEIGHT_OF_EVERYONE if cohort == recommender.EVERYONE else 1
        shares = {
            url: weight * n / (counts.total() + prior) for url, n in counts.items()
        }
        for user in members:
            scores[user] |= shares
    expected = []
    for user, urls in enumerate(subscriptions):
        candidates = follower_counts.keys() - urls
        ranked = sorted(
            (-scores[user][url], -follower_counts[url], url) for url in candidates
        )
        expected += [
            (user, n, url, -score) for n, (score, _, url) in enumerate(ranked[:4], 1)
        ]
    assert sorted(model.recommend(follows_df, 4).collect()) == expected


def test_new_users_get_cohort_recommendations_or_fall_back_to_popularity(
    spark, tmp_path
):
    subscriptions = [range(10)] * 9 + [range(20, 30)] * 30
    model = recommender.FeedRecommender.fit(
        make_follows(spark, tmp_path / "known", subscriptions)
    )
    new_user_follows = make_follows(spark, tmp_path / "new", [range(8), ["unheard of"]])
    recommendations = (
        model.save(tmp_path / "model")
        .recommend(new_user_follows, 2)
        .drop("score")
        .collect()
    )
    assert sorted(recommendations) == [
        (0, 1, "8"),
        (0, 2, "9"),
        (1, 1, "20"),
        (1, 2, "21"),
    ]


def test_star_predictions_meet_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    entries, *lookup_tables = read_tables(
        spark, sample_dir, "entries", "feeds", "categories"
    )
    predictions = stars.predict_stars(entries, *lookup_tables, tmp_path)
    pdf = pd.DataFrame(collect_rows(predictions))
    ranks = pdf.probability.rank()[pdf.starred]
    positives = pdf.starred.sum()
    auc = (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )
    assert auc >= 0.65
    assert read_evaluation(spark, tmp_path)["area_under_roc"] == pytest.approx(auc)

    probabilities = collect_rows(predictions.drop("starred"))
    is_train = coalesce(
        col("published_at") < timestamp_literal(stars.TRAINING_END), lit(False)
    )
    loaded_predictions = stars.StarModel.load(spark, tmp_path).predict(
        entries.where(~is_train)
    )
    assert_same_rows(
        collect_rows(loaded_predictions.selectExpr("id as entry_id", "probability")),
        probabilities,
    )
    masked_entries = entries.withColumns(
        {"starred": is_train & col("starred"), "changed_at": lit(None)}
    )
    masked_predictions = stars.predict_stars(
        masked_entries, *lookup_tables, tmp_path / "blinded"
    )
    assert_same_rows(collect_rows(masked_predictions.drop("starred")), probabilities)


def test_every_held_out_entry_gets_a_probability(spark, messy_dir):
    rows = stars.run_star_prediction(spark, messy_dir).orderBy("entry_id").collect()
    query = """SELECT id, starred IS TRUE FROM entries
               WHERE (published_at < TIMESTAMPTZ '2024-10-01 00:00:00+00') IS NOT TRUE
               ORDER BY id"""
    assert [row[:2] for row in rows] == [
        tuple(row.values()) for row in query_duckdb(messy_dir, query)
    ]
    assert all(0 <= row.probability <= 1 for row in rows)


def test_predictive_title_word_raises_star_probability(spark, tmp_path):
    entries = [
        (
            n,
            1,
            n % 5 == 0,
            None,
            "Otters!" if n % 5 == 0 else "taxes",
            None,
            utc(day),
            None,
        )
        for n, day in enumerate(["2024-01-01"] * 500 + ["2024-12-01"] * 2)
    ]
    data_dir = write_tables(tmp_path, {"feeds": [feed(1, 1)], "entries": entries})
    otters, taxes = (
        stars.run_star_prediction(spark, data_dir).orderBy("entry_id").collect()
    )
    assert otters.probability > 0.5 > taxes.probability


def test_star_model_uses_all_predictive_words_in_large_vocabulary(spark, tmp_path):
    train_date = utc("2024-01-01")
    test_date = utc("2024-12-01")
    entries = [
        (
            n,
            1,
            n % 2 == 0,
            None,
            f"word{n % 700}",
            None,
            train_date if n >= 700 else test_date,
            None,
        )
        for n in range(700 * 50)
    ]
    data_dir = write_tables(tmp_path, {"feeds": [feed(1, 1)], "entries": entries})
    rows = stars.run_star_prediction(spark, data_dir).collect()
    assert len(rows) == 700
    assert all(abs(row.probability - row.starred) < 0.35 for row in rows)


def test_star_model_fits_small_training_set_without_positive_labels(spark, tmp_path):
    entries = [make_entry(n, 1, False) for n in range(8)] + [
        make_entry(8, 1, True, "2024-12-01")
    ]
    data_dir = write_tables(
        tmp_path, {"feeds": [feed(1, 1), feed(2, 1)], "entries": entries}
    )
    assert 0.01 < stars.run_star_prediction(spark, data_dir).first().probability < 0.2


def test_category_suggestions_meet_accuracy_threshold(spark, sample_dir, tmp_path):
    suggestions = categories.run_category_suggestion(spark, sample_dir, tmp_path)
    accuracy = np.mean(
        [row.label == row.suggested for row in suggestions.dropna().collect()]
    )
    assert accuracy >= 0.75
    assert read_evaluation(spark, tmp_path)["accuracy"] == pytest.approx(accuracy)

    feeds, entries = (
        df.withColumn("title", upper("title"))
        for df in read_tables(spark, sample_dir, "feeds", "entries")
    )
    held_out = feeds.selectExpr("id as feed_id", "title").join(
        suggestions, "feed_id", "left_semi"
    )
    uppercase_suggestions = categories.CategoryModel.load(spark, tmp_path).suggest(
        held_out, entries
    )
    assert_same_rows(
        collect_rows(uppercase_suggestions.drop("title")),
        collect_rows(suggestions.drop("label")),
    )


def test_every_held_out_feed_gets_a_suggestion(spark, messy_dir):
    rows = (
        categories.run_category_suggestion(spark, messy_dir)
        .orderBy("feed_id")
        .collect()
    )
    feeds_with_url = query_duckdb(
        messy_dir, "FROM feeds WHERE feed_url <> '' ORDER BY id"
    )
    held_out = [
        row["id"] for row in feeds_with_url if md5(row["feed_url"].encode()) < "4"
    ]
    assert [row.feed_id for row in rows] == held_out
    assert not {row.suggested for row in rows} & {None, "", "all"}


def test_segments_explain_variance_in_topic_shares(spark, data_dir, tmp_path):
    rows = collect_rows(segments.run_reader_segments(spark, data_dir, tmp_path))
    labelled = get_labelled_feeds(*read_tables(spark, data_dir, "feeds", "categories"))
    topic_feeds = pd.DataFrame(
        collect_rows(labelled.where(col("label").isin(get_top_topics(labelled))))
    )
    counts = pd.crosstab(topic_feeds.user_id, topic_feeds.label)
    assignments = pd.DataFrame(rows).set_index("user_id").sort_index()
    assert assignments.topic_feeds.to_dict() == counts.sum(axis=1).to_dict()

    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(assignments.segment.to_numpy()).transform("mean")
    assert set(assignments.segment) <= set(range(8))
    assert np.allclose(assignments.distance, ((shares - centroids) ** 2).sum(axis=1))
    top_topic_shares = [
        centroids.loc[user, topic] for user, topic in assignments.segment_topic.items()
    ]
    assert np.allclose(top_topic_shares, centroids.max(axis=1))
    assert (
        assignments.distance.sum()
        <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    assert_same_rows(
        collect_rows(segments.SegmentModel.load(spark, tmp_path).assign(labelled)), rows
    )


def test_themes_recover_synthetic_vocabularies(spark, tmp_path):
    rng = Random(4)
    subjects = ("bird", "soup", "jazz")

    def make_title(feed_id: int) -> str:
        return " ".join(
            ["the", *(f"{subjects[feed_id % 3]}{rng.randrange(15)}" for _ in "abc")]
        )

    tables = {
        "feeds": [feed(feed_id, user_id=feed_id // 2) for feed_id in range(30)],
        "entries": [
            (n, n % 30, True, None, make_title(n), None, None, None) for n in range(300)
        ],
    }
    entries, feeds = read_tables(
        spark, write_tables(tmp_path, tables), "entries", "feeds"
    )
    theme_shares = themes.extract_starred_themes(
        entries, feeds, tmp_path / "model", theme_count=3
    ).collect()
    actual = [
        (row.user_id, *{word[:4] for word in row.top_words}, row.share)
        for row in theme_shares
    ]
    assert sorted(actual) == sorted((n // 2, subjects[n % 3], 0.5) for n in range(30))


def test_theme_shares_sum_to_one_per_user(spark, messy_dir):
    totals = (
        themes.run_starred_themes(spark, messy_dir)
        .groupBy("user_id")
        .sum("share")
        .collect()
    )
    assert totals and all(total == pytest.approx(1) for _, total in totals)
