"""Spark session setup for the CLI, and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The settings below are performance tuning only; results never depend on them.
STARTUP_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2000 partitions Spark reports average shuffle block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
DEFAULT_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, such as the one generated to render a page line.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the keys changed by each micro-batch, rather than whole state files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_CONCURRENT_JOBS = 8


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("feedlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables don't wait for large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
