"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from itertools import batched

import pytest

from feedlens.plans import popularity, reader, sql
from feedlens.publishing import plan
from feedlens.sources.tables import ReaderTables
from feedlens.website import shelves
from tests.comparing import assert_matches_sql, job_name
from tests.samples import (
    append_rows,
    make_entry,
    feed,
    make_small_reader_tables,
    write_tables,
)

ORDERED_REPORTS = {
    reader.run_feed_catalog: sql.FEED_CATALOG,
    reader.run_starred_entries: sql.STARRED_ENTRIES,
}


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan_text: str, table: str) -> list[str]:
    return re.findall(
        rf"Location: [^\n]*/{table}\.parquet\]\n(.*?ReadSchema: [^\n]*)",
        plan_text,
        re.S,
    )


def test_user_summary_pushes_down_filter_prunes_columns_and_avoids_expand(
    spark, small_dir, explained
):
    plan_text = explained(reader.run_user_summary(spark, small_dir))
    (scan,) = find_table_scans(plan_text, "entries")
    assert "EqualTo(starred,true)" in scan
    assert "struct<feed_id:bigint,starred:boolean>" in scan
    assert "Expand" not in plan_text


def test_top_stars_applies_partial_limit_before_each_shuffle(
    spark, small_dir, explained
):
    plan_text = explained(reader.run_user_top_stars(spark, small_dir))
    assert plan_text.count("row_number(), 10, Partial") == 2
    assert "rangepartitioning" not in plan_text


def test_recent_stars_pushes_down_id_filters(spark, small_dir, explained):
    plan_text = explained(reader.run_recent_stars(spark, small_dir, 1))
    expected_ids = {
        "entries": 1,
        "feeds": 100,
        "users": 1,
        "categories": 11,
        "icons": 1,
    }
    for table, row_id in expected_ids.items():
        (scan,) = find_table_scans(plan_text, table)
        assert f"EqualTo(id,{row_id})" in scan


def test_file_contents_read_by_tasks_are_not_broadcast(
    spark, small_dir, explained, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    plan_tree = explained(shelves.run_shelf_pages(spark, small_dir)).partition("\n\n")[
        0
    ]
    assert "MapInArrow" in plan_tree.partition("BroadcastExchange")[0]


def test_large_duplicate_icons_are_not_broadcast(
    spark, small_dir, tmp_path, explained, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    duplicate_icons = [(icon_id, "image/png", bytes(60_000)) for icon_id in range(1200)]
    data_dir = write_tables(
        tmp_path, make_small_reader_tables() | {"icons": duplicate_icons}
    )
    assert "SortMergeJoin" in explained(reader.run_feed_catalog(spark, data_dir))
    assert "SortMergeJoin" not in explained(reader.run_feed_catalog(spark, small_dir))


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["few icons", "many icons"])
@pytest.mark.parametrize("job", ORDERED_REPORTS, ids=job_name)
def test_icons_are_joined_after_range_partitioning(
    spark, messy_dir, explained, configure, job, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure("spark.sql.adaptive.enabled", True)
    report_df = job(spark, messy_dir)
    (exchange_input,) = re.findall(
        r"Input [^\n]*\nArguments: rangepartitioning", explained(report_df)
    )
    assert "feed_icon" not in exchange_input and "content" not in exchange_input
    assert_matches_sql(report_df, messy_dir, ORDERED_REPORTS[job], ordered=True)


def test_time_range_and_prefix_filters_are_pushed_down(spark, small_dir, explained):
    (entries_scan,) = find_table_scans(
        explained(popularity.run_trending_feeds(spark, small_dir)), "entries"
    )
    assert (
        "GreaterThanOrEqual(changed_at" in entries_scan
        and "LessThan(changed_at" in entries_scan
    )
    plan_text = explained(plan.run_orphan_objects(spark, small_dir))
    assert (
        "StringStartsWith(object_key,site/)"
        in find_table_scans(plan_text, "remote_objects")[0]
    )
    assert "content" not in find_table_scans(plan_text, "site_files")[0]


@pytest.mark.parametrize(
    ("report", "hot_key"),
    [(reader.star_rows, "feed_id"), (reader.catalog_rows, "icon_id")],
    ids=["a hot feed", "feeds without an icon"],
)
def test_adaptive_execution_splits_skewed_join(
    spark, tmp_path, capsys, configure, report, hot_key
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", True)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    data_dir = write_tables(tmp_path, make_small_reader_tables())
    for ids in batched(range(1000, 5000), 1000):
        append_rows(data_dir, "feeds", [feed(n, n, n) for n in ids])
        append_rows(data_dir, "feed_icons", [(n, n) for n in ids[::2]])
        append_rows(
            data_dir, "entries", [make_entry(n, n if n % 2 else 100, True) for n in ids]
        )
    report_df = report(ReaderTables.from_folder(spark, data_dir))
    assert len(report_df.collect()) == 4008
    report_df.explain()
    assert re.search(rf"Join\(skew=true\) \[{hot_key}#", capsys.readouterr().out)
