"""Skew-tolerant joins and small lookups using predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, octet_length

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_FILES_TO_MEASURE = 64
ROW_OVERHEAD_BYTES = 64

MAX_LISTED_ROWS = 200

# Parquet pushes down IN lists up to this size value by value, and longer ones as a min/max range.
VALUES_PER_FILTER = 10


def join_group_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to aggregates grouped by `keys`, using null-safe equality.

    A plain join would run in the same stage as the aggregation, where adaptive query execution
    (AQE) cannot split a skewed key. Null-safe equality forces a separate shuffle on each side,
    which enables AQE's skew handling.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(
        aggregates_df.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def null_safe_semi_join(rows: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Semi-join null-safely on all columns of `keys_df`, or return all rows if it is None."""
    if keys_df is None:
        return rows
    return join_group_aggregates(rows, keys_df.distinct(), keys_df.columns, "left_semi")


def semi_join(
    rows: DataFrame, key_col: str, other_df: DataFrame, other_key_col: str
) -> DataFrame:
    """Return rows whose `key_col` appears in `other_key_col` of `other_df`. Nulls never match."""
    keys_df = other_df.select(col(other_key_col).alias(key_col))
    return null_safe_semi_join(rows.where(isnotnull(key_col)), keys_df)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled for the session."""
    return spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


@lru_cache(maxsize=8)
def is_small(rows: DataFrame, blob: str) -> bool:
    """Return whether `rows` can be broadcast, based on the uncompressed size of column `blob`.

    Spark estimates from file size, which is misleading when repeated large values compress well.
    The result is cached so that a table used in several joins is measured only once.
    """
    if len(rows.inputFiles()) > MAX_FILES_TO_MEASURE:
        return False
    row_count, size_bytes = rows.agg(count("*"), F.sum(octet_length(blob))).first()
    return row_count * ROW_OVERHEAD_BYTES + (size_bytes or 0) <= MAX_BROADCAST_BYTES


class PushdownLookup:
    """Look up the records in other tables referenced by the foreign key columns of `rows`.

    For small inputs, the ids are pushed down to the file scan as filters, skipping most of the
    other table. Larger inputs fall back to a semi-join.
    """

    def __init__(self, rows: DataFrame, *id_cols: str) -> None:
        self._rows = rows
        self._listed = rows.select(*id_cols).orderBy(*id_cols).take(MAX_LISTED_ROWS + 1)

    def follow(self, id_col: str, table: DataFrame, key: str = "id") -> DataFrame:
        """Return the rows of `table` whose `key` appears in `id_col`."""
        if len(self._listed) > MAX_LISTED_ROWS:
            return semi_join(table, key, self._rows, id_col)
        ids = sorted(
            {int(row[id_col]) for row in self._listed if row[id_col] is not None}
        )
        in_lists = (
            ", ".join(map(str, batch)) for batch in batched(ids, VALUES_PER_FILTER)
        )
        return table.where(
            " or ".join(f"{key} in ({in_list})" for in_list in in_lists) or "false"
        )
