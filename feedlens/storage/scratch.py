"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from feedlens.session import is_local
from feedlens.settings import SettingsError
from feedlens.storage.files import join_path, is_folder, resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


class ScratchFolder:
    """A folder with a unique random name. The library never deletes any other kind of folder."""

    def __init__(self, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        self.location = join_path(parent, self.name)

    def remove(self) -> None:
        """Delete the folder if it exists."""
        if is_folder(self.location):
            fs, path = resolve(self.location)
            fs.delete_dir(path)

    def rename(self, spark: SparkSession, location: str) -> None:
        """Move the completed folder to its final `location`, which must not exist yet."""
        source, target = map(
            spark._jvm.org.apache.hadoop.fs.Path, (self.location, location)
        )
        fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(target) or not fs.rename(source, target):
            raise FileExistsError(f"{self.location} can't become {location}")


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, so Spark and Python tasks resolve it alike."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise SettingsError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-"))
        folder = sc.getCheckpointDir()
    return join_path(qualify_location(spark, folder), f"feedlens-{sc.applicationId}")


def resolve_output_folder(
    spark: SparkSession, label: str, chosen: str | None = None
) -> str:
    """Return a job's output folder: `chosen` if given, or else a new path in the shared folder."""
    return (
        qualify_location(spark, chosen)
        if chosen
        else ScratchFolder(get_shared_folder(spark), label).location
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new shared path that is deleted when the enclosing `scratch_scope`, if any, exits."""
    folder = ScratchFolder(get_shared_folder(spark), label)
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this scope on exit.

    Long-running jobs use one scope per batch.
    """
    scoped_folders: list[ScratchFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, using `spark` if given.

    This truncates the lineage and freezes any nondeterministic results. Unlike a checkpoint, a
    table also gives downstream steps column pruning and accurate size statistics for join
    planning. Any `options` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    location = scratch_folder(spark, "step")
    rows.write.options(**options).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count."""
    table, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return table, metrics["rows_written"]
