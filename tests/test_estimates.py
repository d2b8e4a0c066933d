"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from math import ceil, floor

import pytest

from feedlens.plans import estimates, sql
from feedlens.storage.table_set import TableSet
from tests.comparing import assert_same_rows, collect_rows, query_duckdb


def index_by_key(rows: list[dict], key: str) -> dict:
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def assert_close(
    actual: list[dict], exact: list[dict], key: str, exact_column: str
) -> None:
    actual = index_by_key(actual, key)
    exact = index_by_key(exact, key)
    assert actual.keys() == exact.keys()
    for key_value, row in exact.items():
        assert actual[key_value][exact_column] == row[exact_column]
        for column in row.keys() - {key, exact_column}:
            tolerance = min(row[column], 1)
            assert actual[key_value][column] == pytest.approx(
                row[column], rel=0.05, abs=tolerance
            )


def test_site_reach(spark, data_dir):
    actual = collect_rows(estimates.run_approx_site_reach(spark, data_dir))
    assert_close(
        actual, query_duckdb(data_dir, sql.EXACT_SITE_REACH), "host", "entry_count"
    )


def test_active_starrers_are_computed_from_stored_sketches_only(
    spark, data_dir, tmp_path
):
    actual = collect_rows(
        estimates.run_approx_active_starrers(spark, data_dir, tmp_path)
    )
    assert_close(
        actual, query_duckdb(data_dir, sql.EXACT_ACTIVE_STARRERS), "day", "stars"
    )
    stored_sketches = TableSet(spark, tmp_path).read(estimates.DAILY_STARRERS)
    assert_same_rows(collect_rows(estimates.active_starrers(stored_sketches)), actual)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    users = spark.range(100_000)
    feeds = users.selectExpr("id", "id as user_id")
    stars = users.selectExpr(
        "id as feed_id", "true as starred", "timestamp(0) as changed_at"
    )
    sketches = estimates.daily_starrers(stars, feeds)
    assert len(sketches.first().sketch) < 17_000
    assert estimates.active_starrers(sketches).first().users_1d == pytest.approx(
        100_000, rel=0.03
    )


def test_star_delay(spark, data_dir):
    actual = index_by_key(
        collect_rows(estimates.run_approx_star_delay(spark, data_dir)), "label"
    )
    exact = index_by_key(query_duckdb(data_dir, sql.SORTED_STAR_DELAYS), "label")
    assert actual.keys() == exact.keys()
    for label, row in actual.items():
        delays = exact[label]["delays"]
        assert row["stars"] == len(delays)
        for name, quantile in estimates.DELAY_QUANTILES.items():
            low = floor((quantile - 0.005) * len(delays))
            high = ceil((quantile + 0.005) * len(delays))
            assert row[name] in delays[max(low - 1, 0) : high + 1]


def test_busiest_feeds(spark, data_dir):
    actual = index_by_key(
        collect_rows(estimates.run_approx_busiest_feeds(spark, data_dir)), "feed_url"
    )
    exact = dict(
        row.values() for row in query_duckdb(data_dir, sql.ENTRIES_PER_ADDRESS)
    )
    total = sum(exact.values())
    assert {
        url for url, count in exact.items() if count >= total / 500
    } <= actual.keys()
    for url, row in actual.items():
        assert row["total_entries"] == total
        assert exact[url] >= total / 1000
        assert abs(row["entry_count"] - exact[url]) <= total / 1000
