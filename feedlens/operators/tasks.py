"""Helpers for distributing file and network I/O across Spark executors."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.storage.scratch import materialize_with_metrics

RowIterator = Iterator[dict]
BatchIterator = Iterator[pa.RecordBatch]

MAX_TASKS = 100_000
ITEMS_PER_TASK = 10_000
ITEMS_BEFORE_SPREADING = 1000
BYTES_PER_TASK = 256 * 1024 * 1024
BATCH_ROWS = 4096
BATCH_BYTES = 4 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame as a local relation, which is read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def choose_task_count(
    spark: SparkSession, needed: float, worthwhile: float = MAX_TASKS
) -> int:
    """Return the greater of `needed` and the default parallelism, capped at `worthwhile`."""
    target_tasks = max(needed, spark.sparkContext.defaultParallelism)
    return max(1, ceil(min(target_tasks, worthwhile, MAX_TASKS)))


def repartition_by_workload(
    rows: DataFrame, item_count: int, size_bytes: int = 0
) -> DataFrame:
    """Repartition by the workload the rows represent, which Spark cannot infer from their size."""
    required_tasks = max(item_count / ITEMS_PER_TASK, size_bytes / BYTES_PER_TASK)
    return rows.repartition(
        choose_task_count(rows.sparkSession, required_tasks, worthwhile=item_count)
    )


def repartition_one_per_task(rows: DataFrame, count: int) -> DataFrame:
    """Put each of a few expensive rows in its own partition. A plain repartition can be uneven."""
    indexed_df = rows.coalesce(1).withColumn(
        "_task", monotonically_increasing_id().cast("int")
    )
    num_partitions = choose_task_count(rows.sparkSession, count, worthwhile=count)
    return indexed_df.repartitionById(num_partitions, "_task").drop("_task")


def map_batches(
    rows: DataFrame,
    func: Callable[[BatchIterator], BatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with batches of `BATCH_BYTES`, unless the session sets another size.

    A task holds several copies of each batch, all off-heap. With long text values, Spark's
    default batch size would exceed the executor's memory overhead.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_batches(batches: BatchIterator) -> BatchIterator:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)


def map_rows(
    rows: DataFrame, func: Callable[[RowIterator], Iterable[dict]], schema: str
) -> DataFrame:
    """Run `func` once per partition on rows as dicts, transferred in size-bounded Arrow batches.

    Tasks can be retried, so `func` must be idempotent.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: BatchIterator) -> BatchIterator:
        buffer, buffer_size = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_size += sum(
                len(value)
                for value in result.values()
                if isinstance(value, str | bytes)
            )
            if len(buffer) >= BATCH_ROWS or buffer_size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(rows, process_batches, spark_schema)


def for_each_partition(rows: DataFrame, action: Callable[[RowIterator], None]) -> None:
    """Eagerly run `action` on every partition, raising if any partition fails."""

    def process_partition(partition: RowIterator) -> list[dict]:
        action(partition)
        return []

    map_rows(rows, process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def crawl(
    spark: SparkSession, visit: Callable[[str], Iterable[dict | str]], schema: str
) -> DataFrame:
    """Traverse a tree in parallel from its root '' and return the leaves.

    `visit(branch)` yields leaves as dicts and child branches as strings. Each task descends into
    the branches it discovers until it reaches its item budget, then returns the rest to be
    repartitioned for the next pass. A large subtree is therefore spread over many tasks, while a
    small tree needs only one pass.
    """
    item_budget = ITEMS_BEFORE_SPREADING

    def crawl_partition(partition: RowIterator) -> RowIterator:
        branch_queue: deque[str] = deque()
        seen_count = 0

        def iter_branches() -> Iterator[str]:
            yield from (row["_branch"] for row in partition)
            while branch_queue and seen_count < item_budget:
                yield branch_queue.popleft()

        for branch in iter_branches():
            for child in visit(branch):
                seen_count += 1
                if not isinstance(child, str):
                    yield child
                elif seen_count < item_budget:
                    branch_queue.append(child)
                else:
                    yield {"_branch": child}
        yield from ({"_branch": branch} for branch in branch_queue)

    frontier_df = spark.range(1, numPartitions=1).select(lit("").alias("_branch"))
    frontier_size = 1
    leaves = None
    while frontier_size:
        listing_df, metrics = materialize_with_metrics(
            map_rows(frontier_df, crawl_partition, f"{schema}, _branch string"),
            branches=F.count("_branch"),
        )
        frontier_size, item_budget = metrics["branches"], ITEMS_PER_TASK
        frontier_df = repartition_by_workload(
            listing_df.select("_branch").dropna(), frontier_size
        )
        new_leaves = listing_df.where(col("_branch").isNull()).drop("_branch")
        leaves = new_leaves if leaves is None else leaves.unionByName(new_leaves)
    return leaves
