"""Spark bucketed tables stored in plain directories, with no permanent catalog entry."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """Bucket count and keys. Tables with the same spec join and group on `keys` with no shuffle."""

    number: int
    keys: Sequence[str]

    def write(self, df: DataFrame, location: str) -> None:
        """Write a new Parquet directory with one sorted file per bucket."""
        writer = df.repartition(self.number, *self.keys).write.bucketBy(
            self.number, *self.keys
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.sortBy(*self.keys).saveAsTable(
                table_name, format="parquet", path=location
            )

    def read(self, spark: SparkSession, location: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucket spec by any Spark session."""
        bucket_cols = ", ".join(f"`{key}`" for key in self.keys)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.number} BUCKETS"
                f" LOCATION '{escaped_location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"feedlens_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
