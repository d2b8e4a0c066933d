"""Tests for the reader reports used to build the site."""

from base64 import b64encode

import pytest

from feedlens.operators import joins
from feedlens.plans import reader, sql
from feedlens.settings import SettingsError
from feedlens.sources.tables import ReaderTables
from tests.comparing import assert_matches_sql, collect_column

TOP_N_JOBS = [
    reader.run_recent_feeds,
    reader.run_recent_stars,
    reader.run_user_top_stars,
]


@pytest.mark.parametrize(
    ("job", "statement", "ordered"),
    [
        pytest.param(
            reader.run_user_summary, sql.USER_SUMMARY, True, id="user_summary"
        ),
        pytest.param(
            reader.run_feed_catalog, sql.FEED_CATALOG, True, id="feed_catalog"
        ),
        pytest.param(
            reader.run_recent_feeds, sql.RECENT_FEEDS, True, id="recent_feeds"
        ),
        pytest.param(
            reader.run_starred_entries, sql.STARRED_ENTRIES, True, id="starred_entries"
        ),
        pytest.param(
            reader.run_recent_stars, sql.RECENT_STARS, True, id="recent_stars"
        ),
        pytest.param(
            reader.run_user_top_stars, sql.USER_TOP_STARS, False, id="user_top_stars"
        ),
        pytest.param(
            reader.run_icon_data_uris, sql.ICON_DATA_URIS, False, id="icon_data_uris"
        ),
    ],
)
def test_report_matches_reference_sql(spark, data_dir, job, statement, ordered):
    assert_matches_sql(job(spark, data_dir), data_dir, statement, ordered)


def test_summary_counts_empty_categories_and_drops_users_without_feeds(
    spark, small_dir
):
    assert reader.run_user_summary(spark, small_dir).collect() == [
        (2, "Bo", 2, 2, 2),
        (1, "ada", 3, 3, 3),
        (4, "dee", 1, 0, 0),
    ]


def test_unicode_collation_sorts_names_regardless_of_case(spark, small_dir):
    catalog_df = reader.feed_catalog(
        ReaderTables.from_folder(spark, small_dir), collation="UNICODE"
    )
    assert collect_column(catalog_df, "feed_id") == [
        101,
        100,
        102,
        103,
        104,
        104,
        105,
        106,
    ]


def test_stars_with_null_publish_time_sort_first(spark, small_dir):
    stars_df = reader.run_starred_entries(spark, small_dir)
    assert collect_column(stars_df, "entry_id") == [7, 9, 8, 3, 2, 6, 6, 1]


def test_recent_feeds_limit_counts_rows_after_icon_join(spark, small_dir):
    recent_df = reader.run_recent_feeds(spark, small_dir, 3).select(
        "feed_id", "icon_id"
    )
    assert recent_df.collect() == [(106, None), (105, None), (104, 1)]


def test_recent_stars_are_ordered_by_change_time(spark, small_dir):
    assert collect_column(reader.run_recent_stars(spark, small_dir, 3), "entry_id") == [
        1,
        9,
        8,
    ]


def test_top_stars_keeps_groups_for_unknown_and_null_user_ids(spark, small_dir):
    stars_df = reader.run_user_top_stars(spark, small_dir, 2).orderBy(
        "user_id", "starred_order"
    )
    expected = [(None, 9), (1, 3), (1, 2), (2, 7), (2, 6), (9, 8)]
    assert stars_df.select("user_id", "entry_id").collect() == expected


def test_icons_are_encoded_as_single_line_data_uris_or_use_default(spark, small_dir):
    icons_df = reader.run_icon_data_uris(spark, small_dir, "blank").orderBy("icon_id")
    assert collect_column(icons_df, "data_uri") == [
        "data:image/png;base64,YWJj",
        "blank",
        "data:None;base64,YWJj",
        f"data:image/png;base64,{b64encode(b'x' * 60).decode()}",
    ]


def test_falls_back_to_join_when_key_list_exceeds_pushdown_limit(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LISTED_ROWS", 2)
    assert_matches_sql(
        reader.run_recent_feeds(spark, messy_dir), messy_dir, sql.RECENT_FEEDS
    )
    assert_matches_sql(
        reader.run_recent_stars(spark, messy_dir), messy_dir, sql.RECENT_STARS
    )


@pytest.mark.parametrize("job", TOP_N_JOBS)
def test_zero_limit_returns_no_rows(spark, small_dir, job):
    assert job(spark, small_dir, 0).isEmpty()


@pytest.mark.parametrize("job", TOP_N_JOBS)
@pytest.mark.parametrize("limit", [-1, "20", 2.5, True])
def test_limit_must_be_non_negative_integer(spark, small_dir, job, limit):
    with pytest.raises(SettingsError, match="non-negative integer"):
        job(spark, small_dir, limit)
