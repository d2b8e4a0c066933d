"""Validate the internal links of static sites before publishing.

Each top-level folder is a site whose pages link to its files by absolute paths such as '/a/b.css'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    when,
)

from feedlens.operators.distances import shortest_distances
from feedlens.sources.tables import read_table

LINK_ATTRIBUTE_PATTERN = r'(?:href|src)="([^"]*)"'
HOME_PAGE_PATTERN = r"\A(?:[^/]+/)?index\.html\z"
INDEX_PAGE = "index.html"


def site_root(rel_path: Column | str) -> Column:
    """Return the path up to and including its first '/', or '' for a top-level file."""
    return regexp_extract(rel_path, r"\A[^/]*/", 0)


def extract_page_links(files: DataFrame) -> DataFrame:
    """Return the page_path, target and link_count of each page's internal links.

    The target is the linked path without its query string or fragment. It is not decoded.
    """
    html = make_valid_utf8(col("content").cast("string"))
    links = files.where(col("rel_path").rlike(r"(?i)\.html\z")).select(
        col("rel_path").alias("page_path"),
        explode(regexp_extract_all(html, lit(LINK_ATTRIBUTE_PATTERN))).alias("link"),
    )
    link = col("link")
    path = regexp_extract(link, r"\A/([^?#]*)", 1)
    index_suffix = when((path == "") | path.endswith("/"), INDEX_PAGE).otherwise("")
    return (
        links.where(link.startswith("/") & ~link.startswith("//"))
        .groupBy(
            "page_path",
            concat(site_root("page_path"), path, index_suffix).alias("target"),
        )
        .agg(count("*").alias("link_count"))
    )


def find_broken_links(files: DataFrame) -> DataFrame:
    """Return the links whose target does not exist in `files`."""
    existing = files.select(col("rel_path").alias("existing"))
    return extract_page_links(files).join(
        existing, col("target") == col("existing"), "left_anti"
    )


def compute_site_reachability(files: DataFrame) -> DataFrame:
    """Return each file's shortest link distance from a home page, or null if it is unreachable."""
    nodes = files.select(col("rel_path").alias("node"))
    edges = extract_page_links(files).select(
        col("page_path").alias("source"),
        "target",
        site_root("page_path").alias("region"),
    )
    distances = shortest_distances(
        edges, nodes.where(col("node").rlike(HOME_PAGE_PATTERN))
    )
    return nodes.join(distances, "node", "left").withColumnRenamed("node", "rel_path")


def run_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal links that point to missing files."""
    return find_broken_links(read_table(spark, data_dir, "site_files"))


def run_site_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's shortest link distance from a home page."""
    return compute_site_reachability(read_table(spark, data_dir, "site_files"))
