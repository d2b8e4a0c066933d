"""Iterative message passing over a bipartite graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feedlens.operators.groups import max_group_rows
from feedlens.operators.tasks import choose_task_count
from feedlens.storage.scratch import materialize, materialize_with_metrics

LEFT, RIGHT = "left", "right"
OTHER_SIDE = {LEFT: RIGHT, RIGHT: LEFT}

CHECKPOINT_INTERVAL = 5

# Below this many edges, a task's startup overhead outweighs its work in an iteration.
MIN_EDGES_PER_TASK = 10_000


class BipartiteGraph:
    """A graph of distinct edges, given as two numeric columns, partitioned for iterative aggregation.

    The edges are partitioned once per direction and cached, so an iteration shuffles only one value
    per node and the partial sums. The edges of high-degree nodes are salted across several tasks.
    Use it as a context manager, and materialize any result that should outlive the cache.
    """

    def __init__(self, edges: DataFrame) -> None:
        edges = edges.toDF(LEFT, RIGHT)
        self._edges_per_task = max_group_rows(edges.sparkSession)
        self._steps = 0
        endpoints = edges.unpivot([], [LEFT, RIGHT], "side", "node")
        self._nodes, metrics = materialize_with_metrics(
            endpoints.groupBy("side", "node").agg(count("*").alias("degree")),
            ends=F.sum("degree"),
            **{side: count_if(col("side") == side) for side in OTHER_SIDE},
        )
        self.edge_count = (metrics["ends"] or 0) // 2
        self.node_counts = {side: metrics[side] for side in OTHER_SIDE}
        self._leaving = {
            side: self._partitioned(edges, side).persist() for side in OTHER_SIDE
        }

    def __enter__(self) -> BipartiteGraph:
        return self

    def __exit__(self, *_: object) -> None:
        for cached in self._leaving.values():
            cached.unpersist()

    def nodes(self, side: str) -> DataFrame:
        """Return `node` and `degree` for the nodes on `side`."""
        return self._nodes.where(col("side") == side).drop("side")

    def neighbour_sums(self, values: DataFrame, side: str) -> DataFrame:
        """Sum the values of each node's neighbours, for the nodes opposite `side`.

        `values` has node, degree and value columns for `side`. The result has the same columns.
        """
        self._steps += 1
        if self._steps % CHECKPOINT_INTERVAL == 0:
            values = materialize(values)
        value_columns = [
            name for name in values.columns if name not in ("node", "degree")
        ]
        all_salts = explode(sequence(lit(0), self._salts() - 1))
        messages = values.select(
            col("node").alias("source"), all_salts.alias("salt"), *value_columns
        )
        return (
            self._leaving[side]
            .join(messages.hint("shuffle_hash"), ["source", "salt"])
            .groupBy("node", "degree")
            .sum(*value_columns)
            .toDF("node", "degree", *value_columns)
        )

    def _salts(self) -> Column:
        return ceil(col("degree") / self._edges_per_task)

    def _partitioned(self, edges: DataFrame, side: str) -> DataFrame:
        directed = edges.withColumnsRenamed({side: "source", OTHER_SIDE[side]: "node"})
        salt = pmod(xxhash64("node"), self._salts())
        required_tasks = self.edge_count / self._edges_per_task
        max_useful_tasks = max(required_tasks, self.edge_count / MIN_EDGES_PER_TASK)
        num_partitions = choose_task_count(
            edges.sparkSession, required_tasks, max_useful_tasks
        )
        return (
            directed.join(
                self.nodes(side).withColumnRenamed("node", "source"), "source"
            )
            .select("source", salt.alias("salt"), "node")
            .join(self.nodes(OTHER_SIDE[side]), "node")
            .repartition(num_partitions, "source", "salt")
        )
