"""Resolve single-successor chains, such as redirects, to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from feedlens.storage.scratch import materialize_with_metrics


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return `node`, `end` and `hops`, given two columns that map each node to its only successor.

    `end` is the first node without a successor. Both `end` and `hops` are null if the chain leads
    into a cycle. Pointer jumping doubles the distance covered in each iteration, so a chain of n
    edges takes about log n iterations. Once an iteration resolves no new chain, only cycles remain.
    """
    paths = edges.toDF("node", "end").withColumns(
        {"hops": lit(1).cast("long"), "finished": lit(False)}
    )
    prev_unresolved_count = None
    while True:
        successors = paths.toDF(
            "end", "further_end", "further_hops", "further_finished"
        )
        extended_paths = (
            paths.where("not finished")
            .join(successors, "end", "left")
            .select(
                "node",
                coalesce("further_end", "end").alias("end"),
                (col("hops") + coalesce("further_hops", lit(0))).alias("hops"),
                coalesce("further_finished", lit(True)).alias("finished"),
            )
        )
        paths, metrics = materialize_with_metrics(
            paths.where("finished").unionByName(extended_paths),
            open=count_if(~col("finished")),
        )
        if metrics["open"] in (0, prev_unresolved_count):
            resolved_columns = (
                when(col("finished"), col(name)).alias(name) for name in ("end", "hops")
            )
            return paths.select("node", *resolved_columns)
        prev_unresolved_count = metrics["open"]
