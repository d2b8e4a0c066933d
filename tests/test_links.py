"""Tests comparing the link checks with a pure-Python reference implementation."""

import re
from collections import Counter

from feedlens.website import links
from tests.comparing import bfs_distances, query_duckdb
from tests.samples import write_tables


def read_files_and_links(data_dir: str) -> tuple[set[str], list[tuple[str, str]]]:
    files = dict(row.values() for row in query_duckdb(data_dir, "FROM site_files"))
    edges = []
    for path in (path for path in files if path.lower().endswith(".html")):
        for link in re.findall(
            '(?:href|src)="([^"]*)"', files[path].decode(errors="replace")
        ):
            if link.startswith("/") and not link.startswith("//"):
                target = link.partition("?")[0].partition("#")[0]
                target += "index.html" * target.endswith("/")
                edges.append((path, path[: path.find("/") + 1] + target[1:]))
    return set(files), edges


def test_broken_links(spark, data_dir):
    paths, edges = read_files_and_links(data_dir)
    broken_counts = Counter(link for link in edges if link[1] not in paths)
    expected = sorted((*link, count) for link, count in broken_counts.items())
    assert expected
    assert sorted(links.run_broken_links(spark, data_dir).collect()) == expected


def test_reachability(spark, data_dir):
    paths, edges = read_files_and_links(data_dir)
    home_pages = [path for path in paths if path.split("/", 1)[-1] == "index.html"]
    distances = bfs_distances(edges, home_pages)
    expected = [(path, distances.get(path)) for path in sorted(paths)]
    assert sorted(links.run_site_reachability(spark, data_dir).collect()) == expected


def test_reachability_traverses_long_link_chain(spark, tmp_path):
    pages = [
        (f"blog/{n or 'index'}.html", f'href="/{n + 1}.html"'.encode())
        for n in range(1000)
    ]
    reachability_df = links.run_site_reachability(
        spark, write_tables(tmp_path, {"site_files": pages})
    )
    assert dict(reachability_df.collect()) == {
        path: depth for depth, (path, _) in enumerate(pages)
    }
