"""Health status of each site, updated incrementally from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_micros

from feedlens.operators.joins import join_group_aggregates
from feedlens.operators.tasks import create_local_df
from feedlens.plans.refreshes import is_failure, is_healthy, last_success
from feedlens.settings import REFRESH_INTERVAL_SECONDS, require_non_negative_int
from feedlens.sources.tables import read_stream
from feedlens.storage.files import join_path
from feedlens.storage.scratch import resolve_output_folder
from feedlens.storage.table_set import TableSet
from feedlens.streaming.job import StreamStep, StreamJob, build_replace_step


class LiveRefreshHealth(StreamJob):
    """Tracks each job's last success, whether it is recent, and the number of failures since.

    The reference time is the latest finish time across all jobs, so a job that stops reporting
    becomes unhealthy without any new rows of its own. A failure is retained only until a later
    success, after which neither it nor a late duplicate of it is counted.
    """

    name = "refresh_health"
    jobs_table = "jobs"
    failures_table = "open_failures"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        interval_seconds: int = REFRESH_INTERVAL_SECONDS,
    ) -> None:
        require_non_negative_int("interval_seconds", interval_seconds)
        super().__init__(spark, state_dir)
        self.interval_seconds = interval_seconds
        self.state = TableSet(spark, join_path(self.state_dir, "tables"))

    def steps(self, runs: DataFrame) -> list[StreamStep]:
        return [build_replace_step(self.state, runs, self._update)]

    def result(self) -> DataFrame:
        committed = TableSet(self.spark, self.state.folder)
        if committed.is_empty:
            schema = "job string, last_success timestamp, healthy boolean, failures_since long"
            return create_local_df(self.spark, [], schema)
        return committed.read(self.name)

    def _update(self, batch: DataFrame) -> None:
        batch_jobs = batch.groupBy("job").agg(
            last_success().alias("last_success"),
            F.max("finished_at").alias("last_finish"),
        )
        max_aggs = (F.max(name).alias(name) for name in ("last_success", "last_finish"))
        jobs = (
            self._with_stored(self.jobs_table, batch_jobs).groupBy("job").agg(*max_aggs)
        )
        jobs = self.state.replace(self.jobs_table, jobs)

        run_time = coalesce("finished_at", "started_at")
        new_failures = batch.where(is_failure() & run_time.isNotNull())
        failures = self._with_stored(self.failures_table, new_failures)
        open_failures = (
            join_group_aggregates(failures.distinct(), jobs, ["job"])
            .where(isnull("last_success") | (run_time > col("last_success")))
            .select(*batch.columns)
        )
        failure_counts = (
            self.state.replace(self.failures_table, open_failures)
            .groupBy("job")
            .count()
        )

        reference_micros = jobs.agg(F.max(unix_micros("last_finish"))).scalar()
        age_micros = reference_micros - unix_micros("last_success")
        health = jobs.join(failure_counts, "job", "left").select(
            "job",
            "last_success",
            is_healthy(age_micros, self.interval_seconds).alias("healthy"),
            coalesce("count", lit(0)).alias("failures_since"),
        )
        self.state.replace(self.name, health)

    def _with_stored(self, name: str, df: DataFrame) -> DataFrame:
        return df.unionByName(self.state.read(name)) if name in self.state else df


def run_stream_refresh_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored health status of all sites from the run log and return it."""
    state_dir = resolve_output_folder(spark, LiveRefreshHealth.name, output_dir)
    job = LiveRefreshHealth(spark, state_dir)
    return job.catch_up(read_stream(spark, data_dir, "refresh_runs"))
