"""Parquet tables that a job replaces together in one atomic commit."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.session import run_concurrently
from feedlens.storage.buckets import BucketSpec
from feedlens.storage.files import (
    join_path,
    list_children,
    is_file,
    read_bytes,
    write_file,
)
from feedlens.storage.scratch import ScratchFolder, qualify_location

COMMIT_FILE = "_current.json"


class TableSet:
    """Named tables in one folder, with a single writer.

    Each table version is a plain Parquet folder with a unique name. `commit` replaces a small
    manifest that points to the current versions and stores the job's metadata (`notes`). A job
    that stops before committing leaves the visible state unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_location(spark, folder)
        self._written: list[ScratchFolder] = []
        self.reload()

    def reload(self) -> None:
        """Reload the committed state, discarding uncommitted writes."""
        manifest_path = join_path(self.folder, COMMIT_FILE)
        manifest = (
            json.loads(read_bytes(manifest_path)) if is_file(manifest_path) else {}
        )
        self.batch_id: int | None = manifest.get("batch_id")
        self.notes: dict[str, dict] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._committed = self._subfolders()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The names of all tables."""
        return list(self._tables)

    @property
    def is_empty(self) -> bool:
        """Whether the set has no tables yet."""
        return not self._tables

    def read(self, name: str, *other_names: str) -> DataFrame:
        """Read a table, or the union of several with the same schema.

        Uncommitted writes made through this instance are included.
        """
        if name not in self:
            raise FileNotFoundError(f"{self.folder} holds no complete table {name!r}")
        schema = StructType.fromJson(self._tables[name]["schema"])
        subfolders = (
            self._tables[table]["subfolder"] for table in (name, *other_names)
        )
        locations = [join_path(self.folder, subfolder) for subfolder in subfolders]
        if (buckets := self._tables[name].get("buckets")) and not other_names:
            return BucketSpec(*buckets).read(self.spark, *locations, schema)
        return self.spark.read.schema(schema).parquet(*locations)

    def versions(self, *names: str) -> dict[str, str]:
        """Return each named table's version ID, which changes whenever the table is replaced."""
        return {name: self._tables[name]["subfolder"] for name in names}

    def replace(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Write `df` as a new version of the table and return the stored table."""
        folder = ScratchFolder(self.folder, name)
        self._written.append(folder)
        if buckets:
            buckets.write(df, folder.location)
        else:
            df.write.parquet(folder.location)
        schema = df.schema.jsonValue()
        self._tables[name] = {
            "schema": schema,
            "subfolder": folder.name,
            "buckets": buckets,
        }
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame], buckets: BucketSpec | None = None
    ) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name], buckets), tables
        )

    def commit(self, batch_id: int | None = None) -> None:
        """Commit all writes atomically, recording the ID of the micro-batch they belong to.

        Superseded versions written by this instance are deleted one commit later, giving readers
        of the previous state time to finish. Those from earlier runs are listed by `leftovers`.
        """
        if batch_id is not None:
            self.batch_id = batch_id
        manifest = {
            "batch_id": self.batch_id,
            "notes": self.notes,
            "tables": self._tables,
        }
        write_file(
            join_path(self.folder, COMMIT_FILE),
            [json.dumps(manifest, indent=1).encode()],
        )
        in_use, self._committed = (
            self._committed | self._subfolders(),
            self._subfolders(),
        )
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            folder.remove()
            self._written.remove(folder)

    def leftovers(self) -> list[str]:
        """Return the paths of table versions not referenced by the manifest, for manual cleanup."""
        subfolders = (
            child.name for child in list_children(self.folder) if child.is_folder
        )
        versions = {name for name in subfolders if name.rpartition("-")[0] in self}
        return sorted(
            join_path(self.folder, name) for name in versions - self._committed
        )

    def _subfolders(self) -> set[str]:
        return {table["subfolder"] for table in self._tables.values()}
