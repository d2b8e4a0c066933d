"""Reference DuckDB SQL for the streams' final results, used by tests to validate the Spark jobs."""

from feedlens.plans.sql import (
    FEED_CATALOG,
    RECENT_STARS,
    USER_SUMMARY,
    USER_TOP_STARS,
    with_changes_applied,
)

FINAL_FEED_CATALOG = with_changes_applied(FEED_CATALOG, "feeds")
FINAL_RECENT_STARS = with_changes_applied(RECENT_STARS, "entries")
FINAL_USER_SUMMARY = with_changes_applied(USER_SUMMARY, "feeds", "entries")
FINAL_USER_TOP_STARS = with_changes_applied(USER_TOP_STARS, "feeds", "entries")

_DISTINCT_CHANGES = "(SELECT DISTINCT * FROM entry_changes)"

HOURLY_ACTIVITY = f"""
SELECT f.user_id, timezone('UTC', date_trunc('hour', timezone('UTC', c.changed_at))) AS hour_start,
       count(*) FILTER (op = 'insert') AS inserts, count(*) FILTER (op = 'update') AS updates,
       count(*) FILTER (op = 'delete') AS deletes,
       count(*) FILTER (op <> 'delete' AND starred) AS starred_changes
FROM {_DISTINCT_CHANGES} c LEFT JOIN feeds f ON f.id = c.feed_id GROUP BY f.user_id, hour_start"""

READING_SESSIONS = f"""
WITH pauses AS (
    SELECT f.user_id, c.*,
           epoch_us(changed_at)
           - lag(epoch_us(changed_at)) OVER (PARTITION BY f.user_id ORDER BY changed_at) AS pause
    FROM {_DISTINCT_CHANGES} c JOIN feeds f ON f.id = c.feed_id WHERE op = 'update' AND f.user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY changed_at) AS n
    FROM pauses
)
SELECT user_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS changes, count(DISTINCT entry_id) AS entry_count,
       count(DISTINCT entry_id) FILTER (starred) AS starred_entries
FROM numbered GROUP BY user_id, n"""

STAR_EVENTS = f"""
WITH states AS (
    SELECT c.*, op <> 'delete' AND c.starred IS TRUE AS is_starred, e.starred IS TRUE AS at_first
    FROM {_DISTINCT_CHANGES} c LEFT JOIN entries e ON e.id = c.entry_id
)
SELECT change_id, entry_id,
       CASE WHEN is_starred THEN 'star' WHEN op = 'delete' THEN 'removed'
            ELSE 'unstar' END AS event,
       changed_at
FROM states
QUALIFY is_starred
        <> coalesce(lag(is_starred) OVER (PARTITION BY entry_id ORDER BY change_id), at_first)"""

NEW_FEED_STARS = """
SELECT a.change_id, a.feed_id, a.user_id, a.changed_at AS added_at,
       count(DISTINCT s.entry_id) AS starred_entries, min(s.changed_at) AS first_star_at
FROM feed_changes a
LEFT JOIN (SELECT * FROM entry_changes WHERE op <> 'delete' AND starred) s
       ON s.feed_id = a.feed_id AND s.changed_at >= a.changed_at
      AND s.changed_at < a.changed_at + INTERVAL 48 HOURS
WHERE a.op = 'insert' GROUP BY a.change_id, a.feed_id, a.user_id, a.changed_at"""

FINAL_REFRESH_HEALTH = """
WITH runs AS (
    SELECT *, max(finished_at) FILTER (ok) OVER (PARTITION BY job) AS last_success,
           max(finished_at) OVER () AS clock, coalesce(finished_at, started_at) AS moment
    FROM (SELECT DISTINCT * FROM refresh_runs)
)
SELECT job, last_success,
       coalesce(epoch_us(clock) - epoch_us(last_success) <= 7200e6, false) AS healthy,
       count(moment) FILTER (
           ok IS NOT TRUE AND (last_success IS NULL OR moment > last_success)) AS failures_since
FROM runs GROUP BY job, last_success, clock"""
