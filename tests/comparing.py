"""Helpers for comparing Spark results with DuckDB and pure Python reference results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the session time zone."""
    return _to_utc(df.toArrow().to_pylist())


def collect_column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, preserving row order."""
    return [row[name] for row in collect_rows(df.select(name))]


def job_name(job) -> str:
    """Return the pytest id for a test parametrized by a `run_*` job."""
    return job.__name__.removeprefix("run_")


def bfs_distances(edges: list[tuple], start_nodes: list) -> dict:
    """Return the minimum hop count from any start node to each reachable node."""
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for target in {
            target for source, target in edges if source == node
        } - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return _to_utc([dict(zip(result.columns, row)) for row in result.fetchall()])


def assert_same_rows(
    actual: list[dict], expected: list[dict], ordered: bool = False
) -> None:
    """Assert that columns and values match, comparing floats to nine significant digits."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_counts = Counter(map(_exact_part, actual))
    expected_counts = Counter(map(_exact_part, expected))
    if actual_counts != expected_counts:
        unexpected = list(actual_counts - expected_counts)[:3]
        missing = list(expected_counts - actual_counts)[:3]
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}; unexpected: {unexpected}; missing: {missing}"
        )
    if not ordered:
        actual = sorted(actual, key=_exact_part)
        expected = sorted(expected, key=_exact_part)
    for row, expected_row in zip(actual, expected):
        for name, value in row.items():
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-15
                ), row
            else:
                assert value == expected_row[name]


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that the DuckDB query result is non-empty and matches the DataFrame."""
    expected = query_duckdb(data_dir, query)
    assert expected
    assert_same_rows(collect_rows(df), expected, ordered)


def _exact_part(row: dict) -> str:
    return repr(
        [float if isinstance(value, float) else value for value in row.values()]
    )


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    if isinstance(value, dict):
        return {name: _to_utc(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_to_utc(item) for item in value]
    return value
