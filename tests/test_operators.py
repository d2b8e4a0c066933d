"""Tests for the core operators, checked against plain Python reference results."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from statistics import median
from unittest.mock import Mock

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, spark_partition_id
from pyspark.sql.types import StructType

from feedlens.operators import components, distances, tasks
from feedlens.operators.blocks import blocked_join
from feedlens.operators.chains import find_terminal_nodes
from feedlens.operators.components import connected_components
from feedlens.operators.groups import (
    GROUP_ROWS_SETTING,
    GroupSpec,
    running_max,
    running_min,
    total,
)
from feedlens.operators.intervals import find_latest_covering_interval
from feedlens.operators.joins import null_safe_semi_join, semi_join
from feedlens.operators.kmeans import assign_clusters
from feedlens.operators.ranking import rank_by_count, top_n_per_group
from tests.comparing import bfs_distances, collect_column


@pytest.fixture
def frame(spark):
    def create_df(rows, schema: str):
        columns = StructType.fromDDL(schema).names
        records = [dict(zip(columns, row)) for row in rows]
        return tasks.create_local_df(spark, records, schema).repartition(3)

    return create_df


@pytest.fixture
def dice():
    return Random(11)


@pytest.fixture
def grouped(dice) -> list[tuple]:
    keys = ["hot", "hot", "hot", None, "a", "b"]
    rows = [
        (dice.choice(keys), n, dice.choice([None, *range(-4, 9)])) for n in range(200)
    ]
    return [*rows, ("only nulls", 200, None), ("alone", 201, 3)]


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates(frame, grouped, configure, sliced):
    configure("spark.sql.shuffle.partitions", 7)
    result_df = GroupSpec(("key",), sliced).before(
        frame(grouped, "key string, n long, value long"),
        [desc("n")],
        summed=total("value"),
        least=running_min("value"),
        most=running_max("value"),
    )
    expected = []
    for key, n, value in grouped:
        preceding = [v for k, m, v in grouped if k == key and m > n and v is not None]
        bounds = min(preceding, default=None), max(preceding, default=None)
        expected.append((key, n, value, sum(preceding), *bounds))
    assert sorted(result_df.collect(), key=lambda row: row.n) == expected


@pytest.mark.parametrize("sliced", [False, True])
def test_median_per_group(frame, grouped, sliced, hot_groups):
    grouped += [("large and even", 0, value) for value in [1, 4] * 9]
    grouped += [("even", 0, 1), ("even", 0, 4), ("even", 0, 4), ("even", 0, 1)]
    values_by_key = defaultdict(list)
    for key, _, value in grouped:
        if value is not None:
            values_by_key[key].append(value)
    df = frame(grouped, "key string, n long, value long")
    result_df = GroupSpec(("key",), sliced).median(df, "value", "median")
    assert dict(result_df.collect()) == {
        key: median(values) for key, values in values_by_key.items()
    }


def test_groups_are_sliced_only_when_one_exceeds_row_limit(frame, configure):
    df = frame([(None,)] * 5 + [("a",)], "key string")
    configure(GROUP_ROWS_SETTING, 5)
    assert not GroupSpec.measured(df, "key").sliced
    configure(GROUP_ROWS_SETTING, 4)
    assert GroupSpec.measured(df, "key").sliced


def test_top_n_per_group_with_large_limit(spark, hot_groups):
    df = spark.range(3000).withColumn("key", col("id") % 3 == 0)
    top_df = top_n_per_group(df, ["key"], [desc("id")], 1500)
    stats_df = top_df.groupBy("key").agg(
        count("*"), F.max("position"), max_by("id", "position")
    )
    assert sorted(stats_df.collect()) == [
        (False, 1500, 1500, 751),
        (True, 1000, 1000, 0),
    ]


def test_ties_share_a_rank(frame):
    ranked_df = rank_by_count(
        frame([(5,), (9,), (5,), (0,)], "votes long"), "votes", "rank"
    )
    assert sorted(ranked_df.collect()) == [(0, 4), (5, 2), (5, 2), (9, 1)]


def test_only_null_safe_semi_join_matches_null_keys(frame):
    df = frame([(1,), (2,), (None,)], "id long")
    keys_df = frame([(1,), (1,), (None,)], "id long")
    assert Counter(collect_column(null_safe_semi_join(df, keys_df), "id")) == {
        1: 1,
        None: 1,
    }
    assert collect_column(semi_join(df, "id", keys_df, "id"), "id") == [1]


def test_blocked_join_spreads_skewed_key_across_partitions(frame, dice, hot_groups):
    left, right = (
        [(dice.choice([0, 0, 0, 1, None]), n) for n in range(150)] for _ in "lr"
    )
    joined_df = blocked_join(
        frame(left, "key int, a int"), frame(right, "key int, b int"), ["key"]
    )
    rows = joined_df.select("a", "b", spark_partition_id().alias("task")).collect()
    expected = [
        (a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key is not None
    ]
    assert sorted((row.a, row.b) for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_connected_components_of_long_chain_star_and_cycles(frame, dice):
    chain = dice.sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((9, n) for n in range(5, 50)),
        (1, 2),
        (2, 1),
        (3, 3),
        (4, None),
    ]
    actual = dict(connected_components(frame(edges, "a long, b long")).collect())
    assert actual == dict.fromkeys(chain, 100) | dict.fromkeys(range(5, 50), 5) | {
        1: 1,
        2: 1,
    }


def test_connected_components_merges_star_graphs_in_one_iteration(frame, monkeypatch):
    leaders_spy = Mock(wraps=components._leaders)
    monkeypatch.setattr(components, "_leaders", leaders_spy)
    edges_df = frame([(n, 500 + n % 2) for n in range(1000)], "member long, hub long")
    assert dict(connected_components(edges_df).collect()) == {
        n: n % 2 for n in range(1000)
    }
    assert leaders_spy.call_count == 1


def test_find_terminal_nodes_resolves_chains_and_returns_null_for_cycles(frame):
    cyclic_edges = [
        (100, 101),
        (101, 102),
        (102, 103),
        (103, 101),
        (200, 201),
        (201, 200),
    ]
    result_df = find_terminal_nodes(
        frame([*pairwise(range(70)), *cyclic_edges], "node long, next long")
    )
    expected = [(n, 69, 69 - n) for n in range(69)] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("edges_per_block", [15, 1000])
def test_shortest_distances_within_and_across_blocks(
    frame, dice, configure, edges_per_block
):
    configure(GROUP_ROWS_SETTING, edges_per_block)
    edges = [
        *pairwise(range(40)),
        *((dice.randrange(80), dice.randrange(80)) for _ in range(60)),
    ]
    edges_df = frame(
        [(a, b, a // 50) for a, b in edges], "source long, target long, region long"
    )
    result_df = distances.shortest_distances(
        edges_df, frame([(0,), (99,)], "node long")
    )
    assert dict(result_df.collect()) == bfs_distances(edges, [0, 99])


@pytest.mark.parametrize("links_back", [False, True])
def test_cross_block_chain_with_random_node_ids_converges_in_two_passes(
    frame, dice, configure, monkeypatch, links_back
):
    configure(GROUP_ROWS_SETTING, 150)
    chain = dice.sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *pairwise(chain[::-1] * links_back),
        *((n, -1) for n in chain),
    ]
    edges_df = frame(
        [(a, b, 0) for a, b in edges], "source long, target long, region long"
    )
    search_spy = Mock(wraps=distances._search)
    monkeypatch.setattr(distances, "_search", search_spy)
    result_df = distances.shortest_distances(
        edges_df, frame([(chain[0],)], "node long")
    )
    assert dict(result_df.collect()) == bfs_distances(edges, chain[:1])
    assert search_spy.call_count == 2


def test_finds_latest_covering_interval_among_overlaps(frame, dice, hot_groups):
    points = [(dice.choice("aab"), dice.randrange(120)) for _ in range(150)]
    starts = [(dice.choice("aac"), dice.randrange(100)) for _ in range(40)]
    intervals = [
        (key, start, start + dice.choice([-1, 0, 1, 5, 33])) for key, start in starts
    ]
    result_df = find_latest_covering_interval(
        frame(points, "key string, time long"),
        frame(intervals, "key string, start long, end long"),
        *("key", "time", "start", "end"),
    )
    expected = []
    for key, time in sorted(set(points)):
        covering = [
            (start, end)
            for k, start, end in intervals
            if k == key and start <= time <= end
        ]
        if covering:
            expected.append((key, time, *max(covering)))
    assert sorted(result_df.collect()) == expected


def test_finds_imbalanced_clusters_regardless_of_row_order_and_partitioning(
    frame, dice
):
    labels = [
        label for label, size in enumerate([300, 200, 20, 15, 10]) for _ in range(size)
    ]
    rows = [
        (n, [dice.gauss(10 * label), dice.gauss()]) for n, label in enumerate(labels)
    ]
    assignments = []
    for ordered_rows in (rows, rows[::-1]):
        points_df = frame(ordered_rows, "n long, at array<double>").repartition(
            2 + len(assignments)
        )
        clustered_df = assign_clusters(
            points_df.withColumn("features", array_to_vector("at")), "n", len(rows), 5
        )
        assignments.append(collect_column(clustered_df.orderBy("n"), "cluster"))
    assert assignments[0] == assignments[1]
    assert len(set(zip(labels, assignments[0]))) == len(set(assignments[0])) == 5


def test_repartition_one_per_task_puts_each_row_in_its_own_partition(spark):
    repartitioned_df = tasks.repartition_one_per_task(
        spark.range(9, numPartitions=9), 9
    )
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == 9


def test_crawl_requeues_items_beyond_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ITEMS_BEFORE_SPREADING", 3)
    monkeypatch.setattr(tasks, "ITEMS_PER_TASK", 20)

    def visit(prefix: str):
        yield {"name": prefix}
        if len(prefix) < 4:
            yield from (prefix + letter for letter in "abc")

    names = collect_column(tasks.crawl(spark, visit, "name string"), "name")
    assert len(names) == len(set(names)) == 1 + 3 + 9 + 27 + 81
