"""DuckDB SQL reference implementations of the source checks, used to test the Spark jobs."""

from feedlens.plans.sql import with_changes_applied
from feedlens.sources.schemas import (
    BINARY,
    READER_PRIMARY_KEYS,
    SCHEMAS,
    STRING,
    TIMESTAMP,
)

LINK_PROBLEMS = """
WITH links(table_name, column_name, row_id, link_icon_id, refers_to, found) AS (
    SELECT 'categories', 'user_id', id, NULL, user_id, user_id IN (SELECT id FROM users)
    FROM categories
    UNION ALL
    SELECT 'feeds', 'user_id', id, NULL, user_id, user_id IN (SELECT id FROM users) FROM feeds
    UNION ALL
    SELECT 'feeds', 'category_id', id, NULL, category_id,
           category_id IN (SELECT id FROM categories)
    FROM feeds
    UNION ALL
    SELECT 'entries', 'feed_id', id, NULL, feed_id, feed_id IN (SELECT id FROM feeds) FROM entries
    UNION ALL
    SELECT 'feed_icons', 'feed_id', feed_id, icon_id, feed_id, feed_id IN (SELECT id FROM feeds)
    FROM feed_icons
    UNION ALL
    SELECT 'feed_icons', 'icon_id', feed_id, icon_id, icon_id, icon_id IN (SELECT id FROM icons)
    FROM feed_icons
)
SELECT * EXCLUDE (found), if(refers_to IS NULL, 'null', 'missing') AS problem
FROM links WHERE found IS NOT TRUE
UNION ALL
SELECT 'feeds', 'category_id', f.id, NULL, f.category_id, 'other_owner'
FROM feeds f JOIN categories c ON c.id = f.category_id WHERE c.user_id <> f.user_id"""

_SIZE_EXPRESSIONS = {
    STRING: "coalesce(sum(strlen(cell)), 0)",
    BINARY: "coalesce(sum(octet_length(cell)), 0)",
}

CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
           {_SIZE_EXPRESSIONS.get(column.dataType, "NULL")}::BIGINT AS total_bytes,
           {"min(cell)" if column.dataType == TIMESTAMP else "NULL::TIMESTAMPTZ"} AS min_time,
           {"max(cell)" if column.dataType == TIMESTAMP else "NULL::TIMESTAMPTZ"} AS max_time
    FROM (SELECT {column.name} AS cell FROM {table})"""
    for table in READER_PRIMARY_KEYS
    for column in SCHEMAS[table]
)


def _build_diff_query(table: str, parent_col: str) -> str:
    columns = sorted(SCHEMAS[table].names)
    diff_exprs = ", ".join(
        f"if(a.{name} IS DISTINCT FROM b.{name}, ['{name}'], [])" for name in columns
    )
    return f"""
    SELECT '{table}' AS table_name, coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete'
                ELSE 'update' END AS op,
           if(op = 'update', flatten([{diff_exprs}]), []) AS changed_columns,
           if(op = 'delete', a.{parent_col}, b.{parent_col}) AS parent_id
    FROM {table} a FULL JOIN ({with_changes_applied(f"FROM {table}", table)}) b ON a.id = b.id
    WHERE op <> 'update' OR changed_columns <> []"""


CAPTURED_CHANGES = " UNION ALL ".join(
    [_build_diff_query("feeds", "user_id"), _build_diff_query("entries", "feed_id")]
)
