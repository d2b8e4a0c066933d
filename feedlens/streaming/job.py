"""Base class and helpers shared by all streaming jobs.

A job is a short chain of streaming queries in update mode. Per-key state lives in Spark's state
store, and each micro-batch appends its changed rows to a `BatchLog`, which the next query reads as
its source. Write volume therefore scales with the batch size, not the state size. No watermark is
set, because late rows must be processed however late they arrive.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.tasks import create_local_df
from feedlens.session import is_local
from feedlens.storage.batch_log import BatchLog
from feedlens.storage.files import join_path
from feedlens.storage.scratch import materialize, qualify_location, scratch_scope
from feedlens.storage.table_set import TableSet

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamStep:
    """One streaming query. `write` must be idempotent, as Spark replays the last batch on restart.

    A step with `fed_back` set reads its own output log. Each batch then includes the previous
    batch's output, so the state can hold both a key's latest value and the last one emitted.
    """

    plan: DataFrame
    write: Callable[[DataFrame, int], None]
    fed_back: bool = False


def build_append_step(
    log: BatchLog, plan: DataFrame, transform: Callable[[DataFrame], DataFrame | None]
) -> StreamStep:
    """Build a step that applies `transform` to each batch and appends the result to `log`.

    `transform` runs on a materialized batch, so adaptive query execution can rebalance its plan.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Even a skipped batch must be consumed so that Spark commits its state store.
            df = materialize(batch, log.spark)
            if batch_id not in log and (output := transform(df)) is not None:
                log.append(output, batch_id)

    return StreamStep(plan, write)


def build_state_lookup_step(
    log: BatchLog,
    updates: DataFrame,
    keys: DataFrame,
    lookup_stream: DataFrame,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    fed_back: bool = False,
) -> StreamStep:
    """Like `build_append_step`, but with a state store lookup instead of a full-table join.

    `lookup_stream` is the stream of a `BatchLog`. `transform` receives a batch of `updates` and the
    latest `lookup_stream` row for each of that batch's `keys`, and possibly for other keys too.
    """
    lookup_rows = lookup_stream.select(*keys.columns, struct("*").alias("recalled"))
    latest_row = max_by("recalled", "recalled.batch").alias("recalled")
    matches = (
        union_by_name(keys, lookup_rows)
        .groupBy(*keys.columns)
        .agg(latest_row)
        .select("recalled")
        .dropna()
    )

    def split_and_transform(batch: DataFrame) -> DataFrame | None:
        batch_updates = batch.where("recalled is null").drop("recalled")
        batch_matches = (
            batch.where("recalled is not null").select("recalled.*").drop("batch")
        )
        return (
            None if batch_updates.isEmpty() else transform(batch_updates, batch_matches)
        )

    return replace(
        build_append_step(log, union_by_name(updates, matches), split_and_transform),
        fed_back=fed_back,
    )


def build_replace_step(
    tables: TableSet, plan: DataFrame, update_tables: Callable[[DataFrame], None]
) -> StreamStep:
    """Build a step that replaces small `tables` on each batch and commits them with the batch ID."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.reload()
        with scratch_scope():
            df = materialize(batch, tables.spark)
            if batch_id != tables.batch_id:
                update_tables(df)
                tables.commit(batch_id)

    return StreamStep(plan, write)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def get_min_time_micros(df: DataFrame, time_col: str) -> int | None:
    """Return the earliest value of `time_col` in Unix microseconds, or None if there is none."""
    return df.agg(F.min(unix_micros(time_col))).first()[0]


class StreamJob(ABC):
    """Maintains a result incrementally. Its logs and Spark checkpoints are stored in `state_dir`."""

    name: str

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = qualify_location(spark, state_dir)

    @abstractmethod
    def steps(self, *streams: DataFrame) -> list[StreamStep]:
        """Return the job's queries. Each reads `streams` or the logs of upstream steps."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, *streams: DataFrame, interval: str = "1 second"
    ) -> list[StreamingQuery]:
        """Start or resume all steps with a processing-time trigger of `interval`."""
        steps = enumerate(self.steps(*streams))
        return [
            self._started(index, step, processingTime=interval) for index, step in steps
        ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data through each step in order and return the result."""
        for index, step in enumerate(self.steps(*streams)):
            if not step.fed_back:
                self._started(index, step, availableNow=True).awaitTermination()
                continue
            # availableNow lists its input files at startup, so it would miss this step's own output.
            query = self._started(index, step, processingTime="0 seconds")
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        return self.result()

    def log(self, name: str, get_initial_rows: Callable[[], DataFrame]) -> BatchLog:
        """Return one of the job's logs, seeded by `get_initial_rows`."""
        return BatchLog(self.spark, join_path(self.state_dir, name), get_initial_rows)

    def empty_log(self, name: str, schema: str) -> BatchLog:
        """Return one of the job's logs, initially empty."""
        return self.log(name, lambda: create_local_df(self.spark, [], schema))

    def _started(
        self, index: int, step: StreamStep, **trigger: bool | str
    ) -> StreamingQuery:
        writer = (
            step.plan.writeStream.outputMode("update")
            .foreachBatch(step.write)
            .option(
                "checkpointLocation",
                join_path(self.state_dir, "checkpoints", str(index)),
            )
            .trigger(**trigger)
        )
        with _query_start_lock, _local_state_partitions(self.spark):
            return writer.start()


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, temporarily set shuffle partitions to the default parallelism if unset.

    State store partitions are never coalesced, so the default of 200 is far too many for one
    machine. A query copies the session config at startup, so the setting is restored right after.
    """
    if not is_local(spark) or spark.conf.get(PARTITIONS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(PARTITIONS_SETTING)
