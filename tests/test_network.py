"""Tests for similarity, clustering, ranking and entity resolution on the user-feed graph."""

from collections import Counter, defaultdict
from math import comb
from random import Random

import pytest

from feedlens.network import (
    bundles,
    communities,
    follows,
    identity,
    outside,
    prefix_filter,
    rank,
    related,
    similarity,
    sql,
)
from feedlens.network.minhash import compute_band_pairs
from feedlens.network.prefix_filter import find_spanning_pairs
from feedlens.network.shelves import Shelves
from feedlens.operators import blocks
from feedlens.operators.groups import GROUP_ROWS_SETTING
from feedlens.operators.tasks import create_local_df
from feedlens.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    job_name,
    collect_rows,
    query_duckdb,
)
from tests.samples import feed, write_tables

REFERENCE_SQL = {
    bundles.run_feed_bundles: sql.FEED_BUNDLES,
    identity.run_feed_moves: sql.FEED_MOVES,
    identity.run_publication_identity: sql.PUBLICATION_IDENTITY,
    rank.run_feed_rank: sql.FEED_RANK,
    related.run_related_feeds: sql.RELATED_FEEDS,
    similarity.run_feed_suggestions: sql.FEED_SUGGESTIONS,
    similarity.run_reader_circles: sql.READER_CIRCLES,
    similarity.run_similar_readers: sql.SIMILAR_READERS,
}


@pytest.fixture
def matches(monkeypatch) -> list[int]:
    """Record the output row count of each many-to-many `blocked_join` call."""
    row_counts = []
    original_join = blocks.blocked_join

    def counting_join(*args):
        joined_df = original_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    for module in (blocks, bundles, follows, prefix_filter, similarity):
        monkeypatch.setattr(module, "blocked_join", counting_join)
    return row_counts


def write_shelf_feeds(data_dir, subscriptions: list[list]) -> str:
    user_url_pairs = [
        (user, str(url)) for user, urls in enumerate(subscriptions) for url in urls
    ]
    feeds = [
        feed(feed_id, user, url=url)
        for feed_id, (user, url) in enumerate(user_url_pairs)
    ]
    return write_tables(data_dir, {"feeds": feeds})


def assert_high_pair_recall(spark, data_dir: str) -> None:
    rows = collect_rows(similarity.run_approx_similar_readers(spark, data_dir))
    actual = {tuple(row.values()) for row in rows}
    exact = {
        tuple(row.values())
        for row in query_duckdb(data_dir, sql.LOOSELY_SIMILAR_READERS)
    }
    assert {pair for pair in exact if pair[-1] == 1} <= actual <= exact
    assert len(rows) == len(actual) >= 0.9 * len(exact) > 0


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_report_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


def test_approx_similar_readers_has_high_recall(spark, data_dir):
    assert_high_pair_recall(spark, data_dir)


def test_recall_is_high_near_threshold_when_all_users_share_two_feeds(spark, tmp_path):
    subscriptions = [
        [
            "hit",
            "other hit",
            f"couple {user // 2}",
            *(f"{user}/{n}" for n in range(3 + user % 2)),
        ]
        for user in range(400)
    ]
    assert_high_pair_recall(spark, write_shelf_feeds(tmp_path, subscriptions))


def test_recall_is_high_when_subscription_sets_span_multiple_rows(spark, tmp_path):
    feed_ranges = (range(1500), range(700, 2200))
    subscriptions = [
        [f"{pair_id}/{n}" for n in feed_range]
        for pair_id in range(10)
        for feed_range in feed_ranges
    ]
    assert_high_pair_recall(spark, write_shelf_feeds(tmp_path, subscriptions * 2))


def test_every_minhash_band_uses_all_urls_of_large_subscription_set(
    spark, tmp_path, configure
):
    data_dir = write_shelf_feeds(tmp_path, [range(3000), range(1, 3001)])
    subscriptions = Shelves.of(read_table(spark, data_dir, "feeds"))
    per_band_pairs = collect_rows(compute_band_pairs(subscriptions))
    configure(GROUP_ROWS_SETTING, 10_000_000)
    assert per_band_pairs
    assert_same_rows(per_band_pairs, collect_rows(compute_band_pairs(subscriptions)))


def test_suggestions_scale_linearly_with_near_duplicate_users(spark, tmp_path, matches):
    shared_feeds = [f"pack {i}" for i in range(10)]
    subscriptions = [
        [
            *shared_feeds,
            f"trio {user // 3:04}",
            *(f"own {user}/{n}" for n in range(user % 4)),
        ]
        for user in range(3000)
    ]
    suggestions = similarity.run_feed_suggestions(
        spark, write_shelf_feeds(tmp_path, subscriptions)
    )
    assert sorted(suggestions.collect()) == [
        (user, position, f"trio {group_id:04}", 3, 3, 3 * group_id)
        for user in range(len(subscriptions))
        for position, group_id in enumerate(
            [n for n in range(11) if n != user // 3][:10], 1
        )
    ]
    assert sum(matches) < 20 * len(subscriptions)


def test_heavy_user_is_only_checked_against_triples_of_frequent_pairs(
    spark, tmp_path, matches
):
    pairs = [[f"news {a}", f"blog {b}"] for a in range(20) for b in range(20)]
    all_urls = {url for pair in pairs for url in pair}
    subscriptions = [*pairs, ["news 0", "blog 0", "blog 1"]] * 4
    data_dir = write_shelf_feeds(tmp_path, [*subscriptions, all_urls])
    bundles_df = bundles.run_feed_bundles(spark, data_dir)
    assert_matches_sql(bundles_df, data_dir, sql.FEED_BUNDLES)
    assert bundles_df.dropna().count() == 1
    *_, heavy_user_candidate_count = matches
    assert heavy_user_candidate_count == 20 < comb(len(all_urls), 3) / 400


def test_near_duplicate_users_form_one_circle_without_generating_all_pairs(
    spark, tmp_path
):
    subscriptions = [
        [*"starter pack", user // 3, f"own {user}"] for user in range(3000)
    ]
    feeds = read_table(spark, write_shelf_feeds(tmp_path, subscriptions), "feeds")
    assert find_spanning_pairs(
        Shelves.of(feeds), similarity.STRICT_THRESHOLD
    ).count() < 2 * len(subscriptions)
    circles = similarity.reader_circles(feeds).drop("user_id").distinct()
    assert circles.collect() == [(0, len(subscriptions))]


@pytest.mark.parametrize(
    "job",
    [similarity.run_reader_circles, similarity.run_feed_suggestions],
    ids=job_name,
)
def test_representative_pairs_give_same_result_as_all_pairs(spark, tmp_path, job):
    rng = Random(8)
    subscriptions = [
        [f"{user % 40}/{int(rng.expovariate(0.25))}" for _ in range(rng.randint(3, 9))]
        for user in range(600)
    ]
    subscriptions += [
        rng.sample("abcdefghij", rng.randint(6, 10))
        + rng.sample(range(150), rng.randint(0, 6))
        for _ in range(150)
    ]
    data_dir = write_shelf_feeds(tmp_path, subscriptions)
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


def test_related_feed_counts_are_exact_with_heavy_users(spark, tmp_path, hot_groups):
    rng = Random(3)
    sizes = [60, 55, 40, 40, 9, *(rng.randint(1, 6) for _ in range(60))]
    data_dir = write_shelf_feeds(
        tmp_path, [rng.sample(range(70), size) for size in sizes]
    )
    assert_matches_sql(
        related.run_related_feeds(spark, data_dir), data_dir, sql.RELATED_FEEDS
    )


def test_communities_recover_planted_partition_despite_hub_feed(spark, tmp_path):
    rng = Random(5)
    subscriptions = [
        ["everyone", *(f"{user % 3}/{n}" for n in rng.sample(range(15), 6))]
        for user in range(90)
    ]
    feeds = read_table(spark, write_shelf_feeds(tmp_path, subscriptions), "feeds")
    members = communities.reading_communities(feeds, communities=3)
    rows = members.collect()
    true_groups = defaultdict(set)
    for row in rows:
        if row.feed_url != "everyone":
            true_groups[row.community_id].add(
                int(row.feed_url[0]) if row.feed_url else row.user_id % 3
            )
    assert sorted(map(sorted, true_groups.values())) == [[0], [1], [2]]
    assert Counter(row.member_type for row in rows) == {"user": 90, "feed": 46}
    assert {row.community_users for row in rows} == {30}
    assert communities.modularity(members) > 0.5


def test_sample_communities_have_high_modularity(spark, sample_dir):
    assert (
        communities.modularity(communities.run_reading_communities(spark, sample_dir))
        > 0.45
    )


def test_outside_feeds_match_on_normalized_url_and_count_distinct_users(
    spark, tmp_path
):
    records = [
        ("a", "1", "https://known.example/"),
        ("a", "1", "http://www.known.example"),
        ("b", "1", "https://known.example/"),
        ("b", "1", "https://new.example/rss"),
        ("b", "2", "https://new.example/rss"),
        ("b", "2", ""),
        ("b", "2", None),
    ]
    rows = [dict(site=site, user_key=user, feed_url=url) for site, user, url in records]
    subscriptions = create_local_df(
        spark, rows, "site string, user_key string, feed_url string"
    )
    data_dir = write_shelf_feeds(
        tmp_path, [["KNOWN.example", "known.example#x"], ["ours.example"]]
    )
    result_df = outside.outside_feeds(
        subscriptions, read_table(spark, data_dir, "feeds")
    )
    assert sorted(result_df.collect()) == [
        ("known.example", "http://www.known.example", 2, 2, 1),
        ("new.example/rss", "https://new.example/rss", 1, 2, 0),
    ]
