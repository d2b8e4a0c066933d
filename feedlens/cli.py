"""Build, publish and monitor a feed reader's site, or run any other job in the library."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from threading import Event

from pyspark.sql import DataFrame

import feedlens
from feedlens.environment import Environment
from feedlens.plans.archive import EntryArchive
from feedlens.plans.refreshes import refresh_health
from feedlens.publishing.journal import Journal
from feedlens.publishing.releases import ReleaseResult, Releases
from feedlens.publishing.site import publish_site
from feedlens.publishing.stores import FolderMirror, ObjectStore, S3Store
from feedlens.publishing.sync import NothingToPublish, SyncResult, sync_folder
from feedlens.session import get_or_create_session
from feedlens.settings import SettingsError, SyncSettings
from feedlens.sources.capture import capture_changes
from feedlens.sources.database import control_totals, extract
from feedlens.sources.staging import read_stage, slice_stage
from feedlens.sources.tables import ReaderTables, SourceError, has_table, read_table
from feedlens.storage.files import join_path
from feedlens.storage.scratch import qualify_location, scratch_folder, scratch_scope
from feedlens.storage.table_set import TableSet
from feedlens.streaming.refresh import (
    SiteRefresher,
    RunLog,
    make_streaming_table_source,
)
from feedlens.website.build import build_site

logger = logging.getLogger(__name__)

OK, UNHEALTHY, REFUSED = 0, 1, 2
JOB_PACKAGE_NAMES = (
    "learning",
    "network",
    "plans",
    "publishing",
    "sources",
    "streaming",
    "website",
)
MAX_DISPLAY_ROWS = 50
USER_ERRORS = (
    SettingsError,
    SourceError,
    NothingToPublish,
    FileExistsError,
    FileNotFoundError,
)


def build(env: Environment, _: argparse.Namespace) -> int:
    """Write data.json, index.html and about.html to PUBLIC_DIR."""
    site = env.site()
    load_tables = _make_table_loader(env)
    build_site(load_tables(), site, _get_site_dir(env))
    print(f"built the site in {_get_site_dir(env)}")
    return OK


def publish(env: Environment, arguments: argparse.Namespace) -> int:
    """Build the site, then sync PUBLIC_DIR to the store."""
    site = env.site()
    store = _create_store(env)
    load_tables = _make_table_loader(env)
    settings = _get_sync_settings(env, arguments)
    _print_result(
        publish_site(
            load_tables(),
            site,
            _get_site_dir(env),
            store,
            settings,
            _create_journal(env),
        )
    )
    return OK


def loop(env: Environment, _: argparse.Namespace) -> int:
    """Publish periodically. On SIGTERM or SIGINT, finish the current refresh and exit."""
    site = env.site()
    store = _create_store(env)
    interval = env.interval_seconds()
    load_tables = _make_table_loader(env, follow_changes=True)
    run_log = RunLog(_get_state_dir(env), env.get("JOB_NAME", RunLog.job))
    stop_event = Event()
    for signum in (signal.SIGTERM, signal.SIGINT):
        signal.signal(signum, lambda *_: stop_event.set())
    refresher = SiteRefresher(
        load_tables,
        site,
        _get_site_dir(env),
        store,
        env.sync(),
        run_log,
        _create_journal(env),
    )
    refresher.run_until(stop_event, interval)
    return OK


def healthcheck(env: Environment, arguments: argparse.Namespace) -> int:
    """Exit with status 1 unless every job in the run log succeeded within two intervals."""
    interval = env.interval_seconds()
    spark = get_or_create_session()
    folder = arguments.folder or RunLog(_get_state_dir(env)).heartbeats
    if not has_table(spark, folder, "refresh_runs"):
        print(f"no refresh has been logged in {folder}")
        return UNHEALTHY
    health = refresh_health(
        read_table(spark, folder, "refresh_runs"), arguments.as_of, interval
    )
    stalest_jobs = health.orderBy("healthy", "last_success", "job").take(
        MAX_DISPLAY_ROWS
    )
    for job in stalest_jobs:
        age = "never" if job.age_seconds is None else f"{job.age_seconds} s ago"
        print(
            f"{job.job} is {'healthy' if job.healthy else 'stale'}; last success: {age}"
        )
    return OK if all(job.healthy for job in stalest_jobs) else UNHEALTHY


def sync(env: Environment, arguments: argparse.Namespace) -> int:
    """Sync a folder to the store without building the site."""
    store = _create_store(env)
    spark = get_or_create_session()
    settings = _get_sync_settings(env, arguments)
    if isinstance(store, Releases):
        _print_result(store.publish_folder(arguments.folder, settings))
        return OK
    inventory = arguments.inventory and read_table(
        spark, arguments.inventory, "remote_objects"
    )
    _print_result(
        sync_folder(
            spark, arguments.folder, store, settings, inventory, _create_journal(env)
        )
    )
    return OK


def releases(env: Environment, _: argparse.Namespace) -> int:
    """List the releases in RELEASES_DIR and mark the live one."""
    release_store = Releases(get_or_create_session(), *env.require("RELEASES_DIR"))
    live_release = release_store.live()
    for release in release_store.numbers():
        print(f"{release} (live)" if release == live_release else release)
    return OK


def rollback(env: Environment, arguments: argparse.Namespace) -> int:
    """Roll back to an earlier release in RELEASES_DIR."""
    _print_result(
        Releases(get_or_create_session(), *env.require("RELEASES_DIR")).roll_back(
            arguments.release
        )
    )
    return OK


def extract_database(env: Environment, arguments: argparse.Namespace) -> int:
    """Extract the tables at DB_URL to a folder and show their control totals."""
    database = env.database()
    control_totals(extract(get_or_create_session(), database, arguments.folder)).show(
        MAX_DISPLAY_ROWS, False
    )
    return OK


def capture(_: Environment, arguments: argparse.Namespace) -> int:
    """Diff two extracts and append the changes to a data folder's change logs."""
    changes = capture_changes(
        get_or_create_session(), arguments.earlier, arguments.later, arguments.folder
    )
    changes.groupBy("table_name", "op").count().orderBy("table_name", "op").show()
    return OK


def archive(_: Environment, arguments: argparse.Namespace) -> int:
    """Move old, unstarred entries from a staging or extract folder to its monthly archive."""
    entry_archive = EntryArchive(get_or_create_session(), arguments.folder)
    entry_archive.move_before(arguments.cutoff)
    print(
        f"{entry_archive.working().count()} entries stay, {entry_archive.archived().count()} are archived"
    )
    return OK


def slice_stars(_: Environment, arguments: argparse.Namespace) -> int:
    """Co-locate stars with their feeds in a staging or extract folder for shuffle-free joins."""
    stars, _ = slice_stage(get_or_create_session(), arguments.folder).slices
    print(f"{stars.count()} stars lie beside their feeds")
    return OK


def leftovers(_: Environment, arguments: argparse.Namespace) -> int:
    """List a folder's stale table versions from earlier runs, which are safe to delete."""
    for location in TableSet(get_or_create_session(), arguments.folder).leftovers():
        print(location)
    return OK


def run(env: Environment, arguments: argparse.Namespace) -> int:
    """Run a built-in job on DATA_DIR and show or save the result."""
    job, (data_dir,) = discover_jobs()[arguments.job], env.require("DATA_DIR")
    arg_providers = {
        "output_dir": lambda: arguments.output_dir,
        "as_of": lambda: arguments.as_of,
        "interval_seconds": env.interval_seconds,
        "site": env.site,
        "sync": env.sync,
    }
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: provider()
        for name, provider in arg_providers.items()
        if name in parameters
    }
    result = job(get_or_create_session(), data_dir, **job_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(MAX_DISPLAY_ROWS)
    return OK


def list_jobs(_: Environment, __: argparse.Namespace) -> int:
    """List the jobs available to `run`."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:25} {inspect.getdoc(job).splitlines()[0]}")
    return OK


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all `run_<name>(spark, data_dir)` jobs for feed reader tables, keyed by name."""
    packages = (
        importlib.import_module(f"{feedlens.__name__}.{name}")
        for name in JOB_PACKAGE_NAMES
    )
    return {
        name.removeprefix("run_"): job
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, job in vars(importlib.import_module(module.name)).items()
        if name.startswith("run_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 2 for invalid settings or source data."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(feedlens.__name__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            return arguments.command(
                Environment.of_process(arguments.env_file), arguments
            )
    except USER_ERRORS as error:
        logger.error("%s", error)
        return REFUSED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__)
    parser.add_argument(
        "--env-file", default=".env", help="a file of further NAME=value settings"
    )
    parser.set_defaults(command=build)
    subparsers = parser.add_subparsers(title="commands; build is the default")

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("build", build)
    publish_parser = add_command("publish", publish)
    add_command("loop", loop)
    healthcheck_parser = add_command("healthcheck", healthcheck)
    healthcheck_parser.add_argument(
        "folder", nargs="?", help="holds refresh_runs; by default the loop's own"
    )
    sync_parser = add_command("sync", sync)
    sync_parser.add_argument("folder")
    sync_parser.add_argument(
        "--inventory", help="holds remote_objects, to use instead of a listing"
    )
    for subparser in (publish_parser, sync_parser):
        subparser.add_argument(
            "--full-scan", action="store_true", help="distrust MANIFEST_DIR"
        )
    add_command("releases", releases)
    add_command("rollback", rollback).add_argument(
        "release",
        nargs="?",
        type=int,
        help="by default the one that the live release replaced",
    )
    add_command("extract", extract_database).add_argument("folder")
    capture_parser = add_command("capture", capture)
    for name in ("earlier", "later", "folder"):
        capture_parser.add_argument(name)
    archive_parser = add_command("archive", archive)
    archive_parser.add_argument("folder")
    archive_parser.add_argument("cutoff", type=datetime.fromisoformat)
    add_command("slice", slice_stars).add_argument("folder")
    add_command("leftovers", leftovers).add_argument("folder")
    add_command("jobs", list_jobs)
    run_parser = add_command("run", run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its files, state or model"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the returned rows, as Parquet"
    )
    for subparser in (healthcheck_parser, run_parser):
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="the time to report on, such as 2025-01-08T00:00Z; by default now",
        )
    return parser


def _make_table_loader(
    env: Environment, follow_changes: bool = False
) -> Callable[[], ReaderTables]:
    """Return a loader for the current tables from the database, staging folder or data folder."""
    if env.get("DB_URL"):
        database, spark = env.database(), get_or_create_session()
        return lambda: extract(
            spark, database, scratch_folder(spark, "extract"), only_stars=True
        )
    if env.get("STAGE_DIR"):
        return partial(read_stage, get_or_create_session(), env.get("STAGE_DIR"))
    if not env.get("DATA_DIR"):
        raise SettingsError("missing settings: DB_URL, STAGE_DIR or DATA_DIR")
    spark, data_dir = get_or_create_session(), env.get("DATA_DIR")
    if follow_changes:
        return make_streaming_table_source(
            spark, data_dir, join_path(_get_state_dir(env), "changes")
        )
    return partial(ReaderTables.from_folder, spark, data_dir)


def _get_sync_settings(env: Environment, arguments: argparse.Namespace) -> SyncSettings:
    return replace(env.sync(), full_scan=arguments.full_scan)


def _create_store(env: Environment) -> ObjectStore | Releases:
    if env.get("RELEASES_DIR"):
        return Releases(get_or_create_session(), env.get("RELEASES_DIR"))
    if env.get("STORE_DIR"):
        spark = get_or_create_session()
        return FolderMirror(
            qualify_location(spark, env.get("STORE_DIR")),
            scratch_folder(spark, "parts"),
        )
    return S3Store(env.bucket())


def _create_journal(env: Environment) -> Journal | None:
    return Journal(env.get("JOURNAL_DIR")) if env.get("JOURNAL_DIR") else None


def _print_result(result: SyncResult | ReleaseResult) -> None:
    changes = result.changes.orderBy("object_key").take(MAX_DISPLAY_ROWS + 1)
    for change in changes[:MAX_DISPLAY_ROWS]:
        print(change.action, change.object_key)
    if len(changes) > MAX_DISPLAY_ROWS:
        print(
            "and more; all changed keys are kept in JOURNAL_DIR or in the releases' manifests"
        )
    print(result)


def _get_site_dir(env: Environment) -> str:
    return env.get("PUBLIC_DIR", "public")


def _get_state_dir(env: Environment) -> str:
    return qualify_location(get_or_create_session(), env.get("STATE_DIR", "state"))
