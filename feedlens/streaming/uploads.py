"""Upload files to an object store as they arrive."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from feedlens.functions.paths import unquote_etag
from feedlens.operators.joins import join_group_aggregates, null_safe_semi_join
from feedlens.publishing.plan import (
    UPLOAD,
    is_action,
    remote_listing,
    with_object_metadata,
)
from feedlens.publishing.stores import ObjectStore, list_objects
from feedlens.publishing.sync import sync_files
from feedlens.settings import SyncSettings
from feedlens.storage.batch_log import BatchLog, exclude_initial_batch, latest
from feedlens.storage.documents import to_inline_files
from feedlens.storage.scratch import materialize_with_count
from feedlens.streaming.job import StreamStep, StreamJob, build_state_lookup_step


class FileUploads(StreamJob):
    """Uploads new and changed files from a file stream with rel_path and content columns.

    Objects are never deleted. The object store is listed once at the start, after which ETags are
    tracked in Spark's state. A batch's uploads become visible there only once the batch is logged,
    so a replayed batch produces the same plan even if some of its uploads already succeeded.
    """

    name = "upload_outcomes"

    def __init__(
        self,
        spark: SparkSession,
        store: ObjectStore,
        settings: SyncSettings,
        state_dir: str,
    ) -> None:
        super().__init__(spark, state_dir)
        self.store = store
        self.settings = replace(settings, delete_orphans=False)

    def steps(self, files: DataFrame) -> list[StreamStep]:
        arrived_at = col("_metadata.file_modification_time").alias("arrived_at")
        files = to_inline_files(files.select("rel_path", "content", arrived_at))
        keys = with_object_metadata(files, self.settings).select("object_key")
        state = self._log.stream()
        return [
            build_state_lookup_step(
                self._log, files, keys, state, self._upload, fed_back=True
            )
        ]

    def result(self) -> DataFrame:
        return latest(exclude_initial_batch(self._log.read()), "object_key").drop(
            "etag"
        )

    @cached_property
    def _log(self) -> BatchLog:
        def load_initial_listing() -> DataFrame:
            objects = list_objects(self.spark, self.store, self.settings.key_start)
            return remote_listing(objects, self.settings).selectExpr(
                "*", "string(null) as action"
            )

        return self.log(self.name, load_initial_listing)

    def _upload(self, files: DataFrame, state: DataFrame) -> DataFrame:
        latest_files = _get_latest_versions(files)
        plan = sync_files(
            latest_files, self.store, self.settings, state, allow_empty=True
        ).plan
        return plan.select("object_key", col("md5").alias("etag"), "action")

    def report(self) -> DataFrame:
        """Return each file's last action, its current ETag in the store, and the ACL of uploads."""
        remote_objects = list_objects(self.spark, self.store, self.settings.key_start)
        return (
            self.result()
            .join(remote_objects, "object_key", "left")
            .select(
                "object_key",
                "action",
                unquote_etag("etag").alias("etag"),
                when(is_action(UPLOAD), col("acl")).alias("acl"),
            )
        )


def _get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest row per path. File contents are shuffled only for duplicate paths."""
    duplicate_paths, duplicate_count = materialize_with_count(
        files.groupBy("rel_path").count().where("count > 1").drop("count")
    )
    if not duplicate_count:
        return files
    latest_file = max_by(struct(*files.columns), struct("arrived_at", "md5")).alias(
        "file"
    )
    deduplicated = (
        null_safe_semi_join(files, duplicate_paths)
        .groupBy("rel_path")
        .agg(latest_file)
        .select("file.*")
    )
    return join_group_aggregates(
        files, duplicate_paths, ["rel_path"], "left_anti"
    ).unionByName(deduplicated)
