"""Streaming output stored as plain Parquet, with one partition directory per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, desc, rank
from pyspark.sql.types import LongType, StructField, StructType

from feedlens.operators.joins import join_group_aggregates
from feedlens.storage.files import join_path, is_folder
from feedlens.storage.scratch import ScratchFolder, qualify_location, scratch_scope

INITIAL_BATCH_ID = -1

# By default, a file stream ignores late-arriving files over a week older than the newest file.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class BatchLog:
    """An append-only Parquet table partitioned by `batch`.

    The log is seeded with the result of `load_initial`, stored as batch INITIAL_BATCH_ID. That
    batch is computed once, when the log is created, and defines the schema.
    """

    def __init__(
        self, spark: SparkSession, folder: str, load_initial: Callable[[], DataFrame]
    ) -> None:
        self.spark = spark
        self.folder = qualify_location(spark, folder)
        if INITIAL_BATCH_ID in self:
            initial_df = spark.read.parquet(self._location(INITIAL_BATCH_ID))
        else:
            with scratch_scope():
                initial_df = load_initial()
                self._write(initial_df, INITIAL_BATCH_ID, is_wanted=lambda: True)
        self._schema = StructType(
            [*initial_df.schema, StructField("batch", LongType())]
        )

    def __contains__(self, batch_id: int) -> bool:
        return is_folder(self._location(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch atomically, unless it is empty or was committed before a restart."""
        observation = Observation()
        aligned_df = df.select(*self._schema.names[:-1])
        observed_df = aligned_df.observe(observation, count("*").alias("rows"))
        self._write(
            observed_df, batch_id, is_wanted=lambda: observation.get["rows"] > 0
        )

    def read(self) -> DataFrame:
        """Return a snapshot of all committed batches, unaffected by later appends."""
        return self.spark.read.schema(self._schema).parquet(self.folder)

    def stream(self) -> DataFrame:
        """Read the log as a stream that consumes whole batches in order."""
        reader = self.spark.readStream.schema(self._schema).options(
            **NO_MAX_FILE_AGE_OPTIONS
        )
        return reader.parquet(self.folder)

    def current(self, *key_cols: str) -> DataFrame:
        """Return the `latest` rows per key. The initial batch is anti-joined rather than ranked."""
        log_df = self.read()
        initial_df = log_df.where(col("batch") == INITIAL_BATCH_ID)
        updates_df = exclude_initial_batch(log_df)
        unchanged_df = join_group_aggregates(
            initial_df, updates_df.select(*key_cols), key_cols, "left_anti"
        )
        return unchanged_df.drop("batch").unionByName(latest(updates_df, *key_cols))

    def _location(self, batch_id: int) -> str:
        return join_path(self.folder, f"batch={batch_id}")

    def _write(
        self, df: DataFrame, batch_id: int, is_wanted: Callable[[], bool]
    ) -> None:
        temp_dir = ScratchFolder(self.folder, "_draft")
        try:
            df.write.parquet(temp_dir.location)
            if is_wanted() and batch_id not in self:
                temp_dir.rename(self.spark, self._location(batch_id))
        finally:
            temp_dir.remove()


def exclude_initial_batch(log_df: DataFrame) -> DataFrame:
    """Return the rows appended after the initial batch."""
    return log_df.where(col("batch") > INITIAL_BATCH_ID)


def latest(log_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return each key's rows from the latest batch that contains it. Keys may be null."""
    batch_rank = rank().over(Window.partitionBy(*key_cols).orderBy(desc("batch")))
    return log_df.withColumn("batch", batch_rank).where("batch = 1").drop("batch")
