"""The refresh loop, which keeps the published site up to date across failures and restarts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from threading import Event
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens import defaults
from feedlens.publishing.journal import Journal
from feedlens.publishing.releases import Releases
from feedlens.publishing.site import publish_site, published_data
from feedlens.publishing.stores import FolderMirror, ObjectStore
from feedlens.session import run_concurrently
from feedlens.settings import (
    REFRESH_INTERVAL_SECONDS,
    SiteSettings,
    SyncSettings,
    require_non_negative_int,
)
from feedlens.sources.schemas import SCHEMAS
from feedlens.sources.tables import ReaderTables, has_table, table_location
from feedlens.storage.files import join_path, write_file
from feedlens.storage.scratch import (
    resolve_output_folder,
    scratch_folder,
    scratch_scope,
)
from feedlens.streaming.tables import LiveFeeds, LiveStars

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunLog:
    """The refresh_runs table in the data folder `folder`. Each run appends one file."""

    folder: str
    job: str = "site"

    @property
    def heartbeats(self) -> str:
        """A data folder with only each job's last success and failure, for health checks."""
        return join_path(self.folder, "heartbeats")

    def record(self, started_at: datetime, ok: bool) -> None:
        """Record a run that just finished. Write errors are logged and don't fail the run."""
        finished_at = datetime.now(timezone.utc)
        run = dict(job=self.job, finished_at=finished_at, ok=ok, started_at=started_at)
        schema = to_arrow_schema(SCHEMAS["refresh_runs"])
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([run], schema), buffer)
        file_ids = {
            self.folder: uuid4(),
            self.heartbeats: uuid5(NAMESPACE_URL, f"{self.job} {ok}"),
        }
        try:
            for folder, file_id in file_ids.items():
                table_path = table_location(folder, "refresh_runs")
                write_file(
                    join_path(table_path, f"{file_id.hex}.parquet"), [buffer.getvalue()]
                )
        except OSError:
            logger.warning(
                "the run log in %s can't be written", self.folder, exc_info=True
            )


def make_streaming_table_source(
    spark: SparkSession, data_dir: str, state_dir: str
) -> Callable[[], ReaderTables]:
    """Return a function that ingests new change log records and returns the current tables.

    Each change log is a separate stream, so either may be missing or appear later.
    """
    base = ReaderTables.from_folder(spark, data_dir)
    jobs = [
        job_cls(base, join_path(state_dir, job_cls.name))
        for job_cls in (LiveFeeds, LiveStars)
    ]

    def load_current_tables() -> ReaderTables:
        runnable_jobs = [
            job for job in jobs if has_table(spark, data_dir, job.logs[0].name)
        ]
        tables = run_concurrently(
            spark, lambda job: job.catch_up_with(data_dir), runnable_jobs
        )
        return replace(
            base, **{job.logs[0].table: df for job, df in zip(runnable_jobs, tables)}
        )

    return load_current_tables


@dataclass(frozen=True)
class SiteRefresher:
    """Builds and publishes the site from the tables that `current_tables` returns.

    Ingestion is decoupled from publishing: changes are committed to the stream's own state first.
    A refresh that fails after that loses no data, because the next one publishes the accumulated
    state whether or not new changes have arrived.
    """

    current_tables: Callable[[], ReaderTables]
    site: SiteSettings
    site_dir: str
    store: ObjectStore | Releases
    sync: SyncSettings
    run_log: RunLog
    journal: Journal | None = None

    def refresh(self) -> None:
        """Refresh once and record the outcome in the run log. Exceptions propagate."""
        started_at, ok = datetime.now(timezone.utc), False
        try:
            with scratch_scope():
                tables = self.current_tables()
                publish_site(
                    tables,
                    self.site,
                    self.site_dir,
                    self.store,
                    self.sync,
                    self.journal,
                )
            ok = True
        finally:
            self.run_log.record(started_at, ok)

    def run_until(
        self, stop_event: Event, interval_seconds: int = REFRESH_INTERVAL_SECONDS
    ) -> None:
        """Refresh periodically until `stop_event` is set. A refresh in progress completes first."""
        require_non_negative_int("interval_seconds", interval_seconds)
        while not stop_event.is_set():
            try:
                self.refresh()
            except Exception:
                logger.exception(
                    "the refresh failed; the next is due in %d s", interval_seconds
                )
            stop_event.wait(interval_seconds)


def run_refresh_loop(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = defaults.SITE,
    sync: SyncSettings = defaults.SYNC,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one iteration of the loop: ingest both change logs, then build and publish the site.

    Returns the published data.json from the store. A later call with the same `output_dir` resumes
    from the saved state.
    """
    folder = resolve_output_folder(spark, "loop", output_dir)
    store = FolderMirror(join_path(folder, "store"), scratch_folder(spark, "parts"))
    table_source = make_streaming_table_source(
        spark, data_dir, join_path(folder, "changes")
    )
    SiteRefresher(
        table_source, site, join_path(folder, "site"), store, sync, RunLog(folder)
    ).refresh()
    return published_data(spark, store, sync)
