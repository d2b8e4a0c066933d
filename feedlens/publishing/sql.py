"""DuckDB reference queries for the sync plans and bucket audits, used to test the Spark jobs."""

from feedlens.plans.sql import (
    FEED_CATALOG,
    REFRESH_HEALTH,
    USER_TOP_STARS,
    with_changes_applied,
)

FILE_MANIFEST = r"""
SELECT 'site/' || rel_path AS object_key, rel_path, octet_length(content) AS size_bytes,
       md5(content) AS md5,
       CASE ending WHEN '.css' THEN 'text/css; charset=utf-8'
                   WHEN '.html' THEN 'text/html; charset=utf-8'
                   WHEN '.js' THEN 'text/javascript; charset=utf-8'
                   WHEN '.json' THEN 'application/json; charset=utf-8'
                   WHEN '.png' THEN 'image/png'
                   WHEN '.svg' THEN 'image/svg+xml'
                   WHEN '.ico' THEN 'image/x-icon'
                   WHEN '.txt' THEN 'text/plain'
                   WHEN '.jpg' THEN 'image/jpeg'
                   ELSE 'application/octet-stream' END AS content_type,
       'public, max-age=' || if(ending IN ('.html', '.json'), 300, 3600) AS cache_control
FROM (SELECT *, lower(regexp_extract(rel_path, '[^/.][^/]*(\.[^/.]*)$', 1)) AS ending
      FROM site_files)
WHERE NOT regexp_matches('/' || rel_path, '/(\.git|__pycache__)/|/(\.DS_Store|Thumbs\.db)$')"""

REMOTE_LISTING = """
SELECT object_key, trim(etag, '"') AS etag
FROM remote_objects WHERE starts_with(object_key, 'site/')"""

ORPHAN_OBJECTS = f"""
SELECT object_key, size_bytes, last_modified FROM remote_objects
WHERE starts_with(object_key, 'site/')
  AND object_key NOT IN (SELECT object_key FROM ({FILE_MANIFEST}))"""

SYNC_PLAN = f"""
SELECT object_key,
       CASE WHEN md5 IS NULL THEN 'delete' WHEN md5 = etag THEN 'skip' ELSE 'upload' END AS action,
       md5, etag
FROM ({FILE_MANIFEST}) FULL JOIN ({REMOTE_LISTING}) USING (object_key)"""

SYNC_SUMMARY = f"""
WITH counts AS (
    SELECT count(*) FILTER (action = 'upload') AS uploaded,
           count(*) FILTER (action = 'skip') AS skipped,
           count(*) FILTER (action = 'delete') AS deleted
    FROM ({SYNC_PLAN})
)
SELECT true AS delete_orphans, * FROM counts
UNION ALL SELECT false, uploaded, skipped, 0 FROM counts"""

HEADER_DRIFT = f"""
SELECT object_key, r.content_type AS stored_type, m.content_type AS wanted_type,
       r.cache_control AS stored_cache, m.cache_control AS wanted_cache
FROM ({SYNC_PLAN}) p JOIN ({FILE_MANIFEST}) m USING (object_key)
JOIN remote_objects r USING (object_key)
WHERE p.action = 'skip'
  AND (stored_type IS DISTINCT FROM wanted_type OR stored_cache IS DISTINCT FROM wanted_cache)"""

BUCKET_USAGE = f"""
WITH beginnings AS (
    SELECT left(object_key, unnest(range(length(object_key) + 1))) AS folder, size_bytes,
           last_modified, object_key IN (SELECT object_key FROM ({ORPHAN_OBJECTS})) AS is_orphan
    FROM remote_objects
)
SELECT folder, length(folder) - length(replace(folder, '/', '')) AS depth,
       count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       max(last_modified) AS last_modified, count(*) FILTER (is_orphan) AS orphan_count,
       sum(if(is_orphan, size_bytes, 0))::BIGINT AS orphan_bytes
FROM beginnings WHERE folder = '' OR ends_with(folder, '/') GROUP BY folder"""

MOVED_OBJECTS = f"""
WITH planned AS ({SYNC_PLAN})
SELECT u.object_key, m.size_bytes, min(d.object_key) AS source_key, count(*) AS source_count
FROM planned u JOIN ({FILE_MANIFEST}) m ON m.object_key = u.object_key
JOIN planned d ON d.etag = u.md5
WHERE u.action = 'upload' AND d.action = 'delete' AND m.size_bytes > 0
GROUP BY u.object_key, m.size_bytes"""

SITE_STATUS = f"""
WITH pending AS (
    SELECT regexp_extract(object_key, '^site/([^/]*)/', 1) AS site, action, size_bytes
    FROM ({SYNC_PLAN}) LEFT JOIN ({FILE_MANIFEST}) USING (object_key)
)
SELECT site, count(*) FILTER (action = 'upload') AS to_upload,
       count(*) FILTER (action = 'skip') AS unchanged,
       count(*) FILTER (action = 'delete') AS to_delete,
       coalesce(sum(size_bytes) FILTER (action = 'upload'), 0)::BIGINT AS upload_bytes,
       max(last_success) AS last_success, bool_or(healthy IS TRUE) AS healthy
FROM pending FULL JOIN (SELECT job AS site, * FROM ({REFRESH_HEALTH})) USING (site)
GROUP BY site"""

PARTIAL_PUBLISHES = """
SELECT o.object_key, r.job, o.last_modified, r.started_at, r.finished_at,
       EXISTS (SELECT 1 FROM refresh_runs later
               WHERE later.job = r.job AND later.ok
                 AND later.started_at > r.finished_at) AS repaired
FROM remote_objects o JOIN refresh_runs r ON r.job = split_part(o.object_key, '/', 2)
WHERE o.object_key LIKE 'site/%/%' AND r.ok IS NOT TRUE
  AND o.last_modified BETWEEN r.started_at AND r.finished_at
QUALIFY row_number() OVER (
    PARTITION BY o.object_key ORDER BY r.started_at DESC, r.finished_at DESC) = 1"""

_SHELF_CONTENTS = f"""
SELECT user_id, count(*) FILTER (NOT is_star) AS feed_count,
       count(*) FILTER (is_star) AS star_count,
       list(record ORDER BY is_star, feed_category, feed_title, place, icon_id) AS records
FROM (
    SELECT user_id, false AS is_star, feed_category, feed_title, feed_id AS place, icon_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (icon_id)))) AS record
    FROM ({FEED_CATALOG})
    UNION ALL
    SELECT user_id, true, NULL, NULL, starred_order, icon_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (entry_id, icon_id))))
    FROM ({USER_TOP_STARS})
) GROUP BY user_id"""

SHELF_CHANGES = f"""
SELECT coalesce(a.user_id, b.user_id) AS user_id,
       CASE WHEN b.records IS NULL THEN 'delete' WHEN a.records = b.records THEN 'skip'
            ELSE 'upload' END AS action,
       a.feed_count AS feeds_before, b.feed_count AS feeds_after,
       a.star_count AS stars_before, b.star_count AS stars_after
FROM ({_SHELF_CONTENTS}) a
FULL JOIN ({with_changes_applied(_SHELF_CONTENTS, "feeds", "entries")}) b
       ON a.user_id IS NOT DISTINCT FROM b.user_id"""
