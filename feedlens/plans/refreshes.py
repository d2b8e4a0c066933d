"""Reports on the run log, which has one row per attempt to rebuild and publish a site."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from feedlens import defaults
from feedlens.functions.times import (
    SECOND,
    timestamp_literal,
    micros_between,
    add_micros,
    utc_day,
    micros_to_seconds,
)
from feedlens.operators.groups import GroupSpec, running_max
from feedlens.settings import REFRESH_INTERVAL_SECONDS, require_non_negative_int
from feedlens.sources.tables import read_table


def is_failure() -> Column:
    """Return true if `ok` is false or null; a killed run never reports a status."""
    return ~col("ok").eqNullSafe(True)


def last_success() -> Column:
    """Return an aggregate expression for the finish time of the latest successful run."""
    return F.max(when(col("ok"), col("finished_at")))


def staleness_threshold_micros(interval_seconds: int) -> int:
    """Return the age in microseconds beyond which a site is stale.

    The threshold allows one interval between runs and another for the run itself.
    """
    require_non_negative_int("interval_seconds", interval_seconds)
    return 2 * interval_seconds * SECOND


def is_healthy(age_micros: Column, interval_seconds: int) -> Column:
    """Check that the age is within the staleness threshold. Null (no success) is unhealthy."""
    return coalesce(
        age_micros <= staleness_threshold_micros(interval_seconds), lit(False)
    )


def refresh_health(
    runs: DataFrame, as_of: datetime, interval_seconds: int = REFRESH_INTERVAL_SECONDS
) -> DataFrame:
    """Return each job's last success, its age, and whether that age is at most two intervals."""
    age_micros = micros_between("last_success", timestamp_literal(as_of))
    health_columns = {
        "age_seconds": micros_to_seconds(age_micros),
        "healthy": is_healthy(age_micros, interval_seconds),
    }
    return (
        runs.groupBy("job")
        .agg(last_success().alias("last_success"))
        .withColumns(health_columns)
    )


def refresh_outages(
    runs: DataFrame, as_of: datetime, interval_seconds: int = REFRESH_INTERVAL_SECONDS
) -> DataFrame:
    """Return each period up to `as_of` in which a site was stale after a successful refresh.

    `failed_runs` counts the failures strictly between the two successes; zero suggests a hung job.
    """
    threshold_micros = staleness_threshold_micros(interval_seconds)
    as_of_ts = timestamp_literal(as_of)
    finished_runs = runs.where(col("finished_at") <= as_of_ts).withColumn(
        "time", col("finished_at")
    )
    timeline = _build_run_timeline(
        finished_runs.distinct(), GroupSpec.measured(finished_runs, "job")
    )

    # Each row belongs to the period started by the previous success; a success also starts a new one.
    succeeded = col("succeeded")
    null_timestamp = lit(None).cast("timestamp")
    current_period = _outage_struct(
        col("previous_success"),
        when(succeeded, col("time")),
        when(succeeded, 0).otherwise(col("failures")),
    )
    next_period = _outage_struct(when(succeeded, col("time")), null_timestamp, lit(0))
    periods = (
        timeline.select("job", inline(array(current_period, next_period)))
        .dropna(subset="last_success")
        .groupBy("job", "last_success")
        .agg(
            F.max("recovered_at").alias("recovered_at"),
            F.sum("failed_runs").alias("failed_runs"),
        )
        .withColumn("stale_from", add_micros("last_success", threshold_micros))
    )
    stale_micros = micros_between("stale_from", coalesce("recovered_at", as_of_ts))
    return periods.where(stale_micros > 0).select(
        "job",
        "last_success",
        "stale_from",
        "recovered_at",
        micros_to_seconds(stale_micros).alias("stale_seconds"),
        "failed_runs",
    )


def refresh_reliability(runs: DataFrame) -> DataFrame:
    """Compute run and failure counts, longest failure streak and durations per job and UTC day.

    Durations cover successful runs only. An unfinished run is dated by its start time. When
    timestamps tie, failures are ordered before successes.
    """
    event_time = coalesce("finished_at", "started_at")
    dated_runs = runs.where(event_time.isNotNull()).withColumns(
        {"time": event_time, "day": utc_day(event_time)}
    )
    daily_groups = GroupSpec.measured(dated_runs, "job", "day")
    duration_micros = micros_between("started_at", "finished_at")
    distinct_runs = dated_runs.distinct().withColumn(
        "seconds", when(col("ok") & (duration_micros >= 0), duration_micros / SECOND)
    )
    streaks = (
        _build_run_timeline(
            distinct_runs,
            daily_groups,
            count("*").alias("runs"),
            F.max("seconds").alias("seconds"),
        )
        .groupBy("job", "day", "previous_success")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("failures").alias("failures"),
            F.max("seconds").alias("seconds"),
        )
    )
    daily_stats = streaks.groupBy("job", "day").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
        F.max("failures").alias("longest_streak"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = daily_groups.median(distinct_runs, "seconds", "median_seconds")
    return daily_stats.join(medians, ["job", "day"], "left").select(
        "job",
        "day",
        "runs",
        "failures",
        "longest_streak",
        "median_seconds",
        "max_seconds",
    )


def _build_run_timeline(
    runs: DataFrame, group_spec: GroupSpec, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group's runs by `time` and add the timestamp of the previous success."""
    aggregated = runs.groupBy(*group_spec.keys, "time").agg(
        count_if(is_failure()).alias("failures"),
        bool_or(~is_failure()).alias("succeeded"),
        *extra_aggs,
    )
    success_time = when(col("succeeded"), col("time"))
    return group_spec.before(
        aggregated, ["time"], previous_success=running_max(success_time)
    )


def _outage_struct(
    last_success: Column, recovered_at: Column, failed_runs: Column
) -> Column:
    return struct(
        last_success.alias("last_success"),
        recovered_at.alias("recovered_at"),
        failed_runs.cast("long").alias("failed_runs"),
    )


def run_refresh_healthcheck(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.HEALTH_AS_OF,
    interval_seconds: int = REFRESH_INTERVAL_SECONDS,
) -> DataFrame:
    """Report whether each refresh job's site is up to date."""
    return refresh_health(
        read_table(spark, data_dir, "refresh_runs"), as_of, interval_seconds
    )


def run_refresh_outages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.HEALTH_AS_OF,
    interval_seconds: int = REFRESH_INTERVAL_SECONDS,
) -> DataFrame:
    """List the periods in which sites were stale."""
    return refresh_outages(
        read_table(spark, data_dir, "refresh_runs"), as_of, interval_seconds
    )


def run_refresh_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failures and run durations for each refresh job."""
    return refresh_reliability(read_table(spark, data_dir, "refresh_runs"))
