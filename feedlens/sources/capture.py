"""Change data capture (CDC) by diffing successive snapshots, for sources with no change log."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    expr,
    isnull,
    lit,
    nvl2,
    struct,
    when,
    xxhash64,
)

from feedlens.functions.times import timestamp_literal
from feedlens.operators.changes import ENTRY_LOG, FEED_LOG, ChangeLog
from feedlens.operators.groups import GroupSpec, max_group_rows
from feedlens.sources.schemas import SCHEMAS
from feedlens.sources.tables import has_table, read_table, table_location
from feedlens.storage.files import join_path, is_file, read_bytes, write_file
from feedlens.storage.scratch import materialize_with_metrics, qualify_location
from feedlens.storage.table_set import TableSet

# The only source column, besides the id, that is populated in a delete record.
PARENT_KEY_COLUMNS = {FEED_LOG: "user_id", ENTRY_LOG: "feed_id"}


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, parent_key: str
) -> DataFrame:
    """Return `op`, `changed_columns` and new values per changed id. Deletes keep `parent_key`."""
    value_columns = [name for name in new_snapshot.columns if name != "id"]
    old, new = (
        df.select("id", struct(*value_columns)) for df in (old_snapshot, new_snapshot)
    )
    changed_rows = (
        old.toDF("id", "old")
        .join(new.toDF("id", "new"), "id", "full")
        .where("not old <=> new")
    )
    op = when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    changed_columns = (
        when((op == "update") & expr(f"not old.{name} <=> new.{name}"), name)
        for name in sorted(value_columns)
    )
    return (
        changed_rows.select("*", "new.*")
        .withColumns(
            {"op": op, "changed_columns": array_compact(array(*changed_columns))}
        )
        .withColumn(parent_key, nvl2("new", parent_key, f"old.{parent_key}"))
        .drop("old", "new")
    )


def capture_changes(
    spark: SparkSession,
    old_snapshot_dir: str,
    new_snapshot_dir: str,
    log_dir: str,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Diff two snapshots and append the changes to the change logs in the data folder `log_dir`.

    Returns table_name, id, op, changed_columns and parent_id for each change. Changes with no
    source timestamp use `captured_at` (default: now). Change ids are reserved before writing, so a
    rerun, even after an interruption, appends only the missing rows. Only the latest capture is
    idempotent: repeating a diff after a different one records it as new changes.
    """
    log_dir, captured_at = qualify_location(
        spark, log_dir
    ), captured_at or datetime.now(timezone.utc)
    snapshot_dirs = [
        qualify_location(spark, folder)
        for folder in (old_snapshot_dir, new_snapshot_dir)
    ]
    snapshots = {
        log: [_read_source_table(spark, folder, log.table) for folder in snapshot_dirs]
        for log in PARENT_KEY_COLUMNS
    }

    def capture_table_changes(log: ChangeLog) -> DataFrame:
        diff = diff_snapshots(*snapshots[log], PARENT_KEY_COLUMNS[log])
        changes, metrics = materialize_with_metrics(
            diff, count=F.count("*"), fingerprint=bit_xor(xxhash64(*diff.columns))
        )
        capture_hash = hashlib.sha256(
            json.dumps([snapshot_dirs, metrics], sort_keys=True).encode()
        )
        checkpoint_path = join_path(log_dir, "_captures", log.name, "latest.json")
        checkpoint = (
            json.loads(read_bytes(checkpoint_path))
            if is_file(checkpoint_path)
            else [None]
        )
        if checkpoint[0] != capture_hash.hexdigest():
            id_offset = _reserve_ids(spark, log_dir, log, metrics["count"])
            checkpoint = [capture_hash.hexdigest(), id_offset, captured_at.isoformat()]
            write_file(checkpoint_path, [json.dumps(checkpoint).encode()])
        _, id_offset, captured_at_iso = checkpoint
        global_group = GroupSpec((), sliced=metrics["count"] > max_group_rows(spark))
        numbered_changes = global_group.numbered(changes, ["id"], "change_id")
        _append_changes(
            numbered_changes,
            log_dir,
            log,
            id_offset,
            datetime.fromisoformat(captured_at_iso),
        )
        table_name = lit(log.table).alias("table_name")
        parent_id = col(PARENT_KEY_COLUMNS[log]).alias("parent_id")
        return changes.select(table_name, "id", "op", "changed_columns", parent_id)

    return reduce(DataFrame.union, map(capture_table_changes, PARENT_KEY_COLUMNS))


def _read_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a database extract, a staging area or a plain data folder."""
    table_set = TableSet(spark, folder)
    return (
        table_set.read(name) if name in table_set else read_table(spark, folder, name)
    )


def _reserve_ids(spark: SparkSession, log_dir: str, log: ChangeLog, count: int) -> int:
    """Reserve `count` ids above all logged or reserved ids; return the previous high-water mark."""
    counter_path = join_path(log_dir, "_captures", log.name, "last_id")
    last_id = int(read_bytes(counter_path)) if is_file(counter_path) else 0
    if has_table(spark, log_dir, log.name):
        (max_logged_id,) = (
            read_table(spark, log_dir, log.name).agg(F.max("change_id")).first()
        )
        last_id = max(last_id, max_logged_id or 0)
    write_file(counter_path, [str(last_id + count).encode()])
    return last_id


def _append_changes(
    changes: DataFrame,
    log_dir: str,
    log: ChangeLog,
    id_offset: int,
    captured_at: datetime,
) -> None:
    spark = changes.sparkSession
    changed_at = timestamp_literal(captured_at)
    if "changed_at" in changes.columns:
        changed_at = when(col("op") == "delete", changed_at).otherwise(
            col("changed_at")
        )
    metadata_columns = {
        "change_id": col("change_id") + id_offset,
        "changed_at": changed_at,
    }
    new_rows = changes.withColumns(metadata_columns).withColumnRenamed("id", log.key)
    new_rows = new_rows.select(*SCHEMAS[log.name].names)
    if has_table(spark, log_dir, log.name):
        existing_rows = read_table(spark, log_dir, log.name).where(
            col("change_id") > id_offset
        )
        new_rows = new_rows.join(existing_rows, "change_id", "left_anti")
    new_rows.write.mode("append").parquet(table_location(log_dir, log.name))
