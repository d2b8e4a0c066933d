"""Reference DuckDB SQL for this package's reports, written for clarity rather than speed.

Tests compare each Spark plan's output with its reference query, using the job's default parameters.
"""

_MIME_TYPE_TEXT = "coalesce(i.mime_type, 'None')"
_DATA_URI = f"""
CASE WHEN octet_length(i.content) > 0
     THEN 'data:' || {_MIME_TYPE_TEXT} || ';base64,' || to_base64(i.content)
     ELSE 'data:,' END"""

_OWNED_ENTRIES = """
SELECT e.*, f.user_id FROM entries e JOIN feeds f ON f.id = e.feed_id WHERE f.user_id IS NOT NULL"""

# Template: call .format() with a column name.
NORMALIZED_ADDRESS = r"""
nullif(rtrim(regexp_replace(regexp_replace(
    split_part(lower(trim({0}, ' ')), '#', 1), '^https?://', ''), '^www\.', ''), '/'), '')"""

LABEL = "nullif(lower(trim(c.title, ' ')), '')"

USER_SUMMARY = """
SELECT * FROM (
    SELECT u.id AS user_id, u.username AS user_name,
           (SELECT count(*) FROM feeds f WHERE f.user_id = u.id) AS feeds_count,
           (SELECT count(*) FROM entries e JOIN feeds f ON f.id = e.feed_id
            WHERE f.user_id = u.id AND e.starred) AS starred_count,
           (SELECT count(*) FROM categories c WHERE c.user_id = u.id) AS category_count
    FROM users u
) WHERE feeds_count > 0
ORDER BY user_name NULLS LAST, user_id"""

ICON_DATA_URIS = f"""
SELECT i.id AS icon_id, i.mime_type, {_DATA_URI} AS data_uri,
       coalesce(octet_length(i.content), 0) = 0 AS is_default
FROM icons i"""

FEED_CATALOG = f"""
SELECT u.id AS user_id, u.username AS user_name, f.id AS feed_id, f.title AS feed_title,
       f.feed_url, f.site_url, c.id AS feed_category_id, c.title AS feed_category,
       {_DATA_URI} AS feed_icon, i.mime_type AS feed_icon_mime, l.icon_id
FROM feeds f
LEFT JOIN users u ON u.id = f.user_id
LEFT JOIN categories c ON c.id = f.category_id
LEFT JOIN feed_icons l ON l.feed_id = f.id
LEFT JOIN icons i ON i.id = l.icon_id
ORDER BY user_name NULLS LAST, feed_category NULLS LAST, feed_title NULLS LAST, f.id, l.icon_id"""

RECENT_FEEDS = f"""
SELECT row_number() OVER (ORDER BY feed_id DESC, icon_id) AS position, *
FROM ({FEED_CATALOG})
QUALIFY position <= 20
ORDER BY position"""

STARRED_ENTRIES = f"""
SELECT f.user_id, k.user_name, k.feed_url, k.feed_title,
       coalesce(k.feed_icon, 'data:,') AS feed_icon, k.feed_icon_mime, k.feed_category_id,
       k.feed_category, k.site_url, e.author AS entry_author, e.title AS entry_title,
       e.url AS entry_url, e.published_at AS entry_published_at,
       e.changed_at AS entry_changed_at, e.id AS entry_id, k.icon_id
FROM entries e
LEFT JOIN feeds f ON f.id = e.feed_id
LEFT JOIN ({FEED_CATALOG}) k ON k.feed_id = f.id
WHERE e.starred
ORDER BY e.published_at DESC NULLS FIRST, e.id DESC, k.icon_id"""

RECENT_STARS = f"""
SELECT row_number() OVER (
           ORDER BY entry_changed_at DESC NULLS FIRST, entry_id DESC, icon_id) AS position, *
FROM ({STARRED_ENTRIES})
QUALIFY position <= 20
ORDER BY position"""

USER_TOP_STARS = f"""
SELECT * EXCLUDE (entry_id, icon_id),
       row_number() OVER (
           PARTITION BY user_id
           ORDER BY entry_published_at DESC NULLS FIRST, entry_id DESC, icon_id) AS starred_order,
       entry_id, icon_id
FROM ({STARRED_ENTRIES})
QUALIFY starred_order <= 10"""

MERGED_ENTRIES = """
SELECT *, NULL::BIGINT AS last_change_id
FROM entries WHERE id NOT IN (SELECT entry_id FROM entry_changes)
UNION ALL
SELECT entry_id, feed_id, starred, author, title, url, published_at, changed_at, change_id
FROM entry_changes
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY change_id DESC) = 1 AND op <> 'delete'"""

MERGED_FEEDS = """
SELECT * FROM feeds WHERE id NOT IN (SELECT feed_id FROM feed_changes)
UNION ALL
SELECT feed_id, user_id, category_id, title, feed_url, site_url
FROM feed_changes
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY change_id DESC) = 1 AND op <> 'delete'"""

FEED_STEPS = """
SELECT id AS feed_id, NULL::BIGINT AS change_id, 'insert' AS op, user_id, category_id, title,
       feed_url, site_url, NULL::TIMESTAMPTZ AS changed_at
FROM feeds
UNION
SELECT feed_id, change_id, op, user_id, category_id, title, feed_url, site_url, changed_at
FROM feed_changes"""

SUBSCRIPTION_HISTORY = f"""
WITH states AS (
    SELECT *, CASE WHEN op <> 'delete'
                   THEN [user_id::TEXT, category_id::TEXT, title, feed_url, site_url] END AS state
    FROM ({FEED_STEPS})
), effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY feed_id ORDER BY change_id NULLS FIRST)
), closed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY feed_id ORDER BY change_id NULLS FIRST) AS ended
    FROM effective
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY change_id NULLS FIRST) AS version,
       user_id, category_id, title, feed_url, site_url, changed_at AS valid_from, ended AS valid_to
FROM closed WHERE op <> 'delete'"""

SUBSCRIPTIONS_AS_OF = f"""
SELECT * FROM ({SUBSCRIPTION_HISTORY})
WHERE coalesce(valid_from <= TIMESTAMPTZ '2025-01-04 00:00:00+00', true)
  AND coalesce(valid_to > TIMESTAMPTZ '2025-01-04 00:00:00+00', true)
QUALIFY version = max(version) OVER (PARTITION BY feed_id)"""

SUBSCRIPTION_CHURN = f"""
WITH steps AS (
    SELECT timezone('UTC', changed_at)::DATE AS day, feed_url, op <> 'delete' AS is_there,
           lag(feed_url) OVER w AS old_url, lag(is_there, 1, false) OVER w AS was_there
    FROM ({FEED_STEPS}) WINDOW w AS (PARTITION BY feed_id ORDER BY change_id NULLS FIRST)
), ends AS (
    SELECT day, feed_url, 1 AS gain, was_there AS moved FROM steps
    WHERE is_there AND NOT (was_there AND old_url IS NOT DISTINCT FROM feed_url)
    UNION ALL
    SELECT day, old_url, -1, is_there FROM steps
    WHERE was_there AND NOT (is_there AND old_url IS NOT DISTINCT FROM feed_url)
)
SELECT feed_url, day, count(*) FILTER (gain > 0 AND NOT moved) AS added,
       count(*) FILTER (gain < 0 AND NOT moved) AS dropped,
       count(*) FILTER (gain > 0 AND moved) AS moved_in,
       count(*) FILTER (gain < 0 AND moved) AS moved_out, sum(gain)::BIGINT AS net
FROM ends WHERE feed_url <> '' AND day IS NOT NULL GROUP BY feed_url, day"""

DUPLICATE_ENTRIES = """
SELECT feed_id, url, count(*) AS copies, count(*) FILTER (starred) AS starred_copies,
       first(id ORDER BY starred IS NOT TRUE, id) AS keep_entry_id
FROM entries WHERE feed_id IS NOT NULL AND url <> '' GROUP BY feed_id, url HAVING copies > 1"""

ICON_AUDIT = """
WITH examined AS (
    SELECT *, coalesce(octet_length(content), 0) AS size_bytes,
           CASE WHEN hex(content) LIKE '89504E47%' THEN 'image/png'
                WHEN hex(content) LIKE '00000100%' THEN 'image/x-icon'
                WHEN hex(content) LIKE 'FFD8FF%' THEN 'image/jpeg'
                WHEN hex(content) LIKE '47494638%' THEN 'image/gif'
                WHEN hex(content) LIKE '3C737667%' THEN 'image/svg+xml' END AS detected_type
    FROM icons
)
SELECT id AS icon_id, size_bytes, detected_type,
       CASE WHEN size_bytes = 0 THEN 'empty'
            WHEN detected_type IS NULL THEN 'unknown'
            WHEN lower(trim(split_part(mime_type, ';', 1), ' ')) = detected_type THEN 'ok'
            ELSE 'wrong_type' END AS status,
       CASE WHEN size_bytes > 0 THEN min(id) OVER (PARTITION BY content) END AS first_icon_id,
       (SELECT count(*) FROM feed_icons l JOIN feeds f ON f.id = l.feed_id
        WHERE l.icon_id = examined.id) AS feed_count
FROM examined"""

DUPLICATE_SUBSCRIPTIONS = f"""
SELECT user_id, {NORMALIZED_ADDRESS.format("feed_url")} AS address,
       list(id ORDER BY id) AS feed_ids, min(id) AS keep_feed_id,
       count(DISTINCT feed_url) AS spellings
FROM feeds WHERE user_id IS NOT NULL AND address IS NOT NULL
GROUP BY user_id, address HAVING count(*) > 1"""

REFRESH_HEALTH = """
WITH ages AS (
    SELECT job, max(finished_at) FILTER (ok) AS last_success,
           epoch_us(TIMESTAMPTZ '2025-01-08 00:00:00+00') - epoch_us(last_success) AS micros
    FROM refresh_runs GROUP BY job
)
SELECT job, last_success, trunc(micros / 1e6)::BIGINT AS age_seconds,
       coalesce(micros <= 7200e6, false) AS healthy
FROM ages"""

REFRESH_OUTAGES = """
WITH runs AS (
    SELECT DISTINCT * FROM refresh_runs WHERE finished_at <= TIMESTAMPTZ '2025-01-08 00:00:00+00'
), periods AS (
    SELECT job, finished_at AS last_success, finished_at + INTERVAL 7200 SECONDS AS stale_from,
           lead(finished_at) OVER (PARTITION BY job ORDER BY finished_at) AS recovered_at
    FROM (SELECT DISTINCT job, finished_at FROM runs WHERE ok)
), ended AS (
    SELECT *, coalesce(recovered_at, TIMESTAMPTZ '2025-01-08 00:00:00+00') AS until FROM periods
)
SELECT * EXCLUDE (until), (epoch_us(until) - epoch_us(stale_from)) // 1000000 AS stale_seconds,
       (SELECT count(*) FROM runs r
        WHERE r.job = p.job AND r.ok IS NOT TRUE AND r.finished_at > p.last_success
          AND (p.recovered_at IS NULL OR r.finished_at < p.recovered_at)) AS failed_runs
FROM ended p WHERE until > stale_from"""

REFRESH_RELIABILITY = """
WITH runs AS (
    SELECT job, coalesce(finished_at, started_at) AS moment, ok IS NOT TRUE AS failed,
           timezone('UTC', moment)::DATE AS day,
           CASE WHEN ok AND finished_at >= started_at
                THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS took
    FROM (SELECT DISTINCT * FROM refresh_runs) WHERE moment IS NOT NULL
), stretches AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (
                  PARTITION BY job, day ORDER BY moment, failed DESC) AS stretch
    FROM runs
), streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY job, day, stretch) AS streak
    FROM stretches
)
SELECT job, day, count(*) AS runs, count(*) FILTER (failed) AS failures,
       max(streak) AS longest_streak, median(took) AS median_seconds, max(took) AS max_seconds
FROM streaks GROUP BY job, day"""

POPULAR_FEEDS = """
WITH addresses AS (
    SELECT feed_url, count(DISTINCT user_id) AS followers, count(*) AS subscriptions
    FROM feeds WHERE feed_url <> '' GROUP BY feed_url
)
SELECT feed_url,
       (SELECT f.title FROM feeds f WHERE f.feed_url = a.feed_url AND f.title <> ''
        GROUP BY f.title ORDER BY count(*) DESC, f.title LIMIT 1) AS title,
       followers, subscriptions,
       (SELECT count(*) FROM entries e JOIN feeds f ON f.id = e.feed_id
        WHERE f.feed_url = a.feed_url AND e.starred) AS stars,
       rank() OVER (ORDER BY followers DESC) AS popularity_rank
FROM addresses a"""

CATEGORY_DIRECTORY = f"""
WITH filed AS (
    SELECT {LABEL} AS label, f.feed_url, f.user_id
    FROM feeds f JOIN categories c ON c.id = f.category_id
    WHERE f.user_id IS NOT NULL AND f.feed_url <> '' AND label IS NOT NULL
), counted AS (
    SELECT label, feed_url, count(DISTINCT user_id) AS filers FROM filed GROUP BY label, feed_url
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY filers DESC, feed_url) AS position,
       feed_url, filers, label_users
FROM counted
JOIN (SELECT label, count(DISTINCT user_id) AS label_users FROM filed GROUP BY label) USING (label)
WHERE label_users >= 2
QUALIFY position <= 10"""

TOP_AUTHORS = f"""
SELECT byline AS author, count(*) FILTER (starred) AS stars,
       count(DISTINCT user_id) FILTER (starred) AS starrers,
       count(DISTINCT url) FILTER (url <> '') AS articles,
       rank() OVER (ORDER BY starrers DESC) AS author_rank
FROM (SELECT *, lower(regexp_replace(trim(author, ' '), ' +', ' ', 'g')) AS byline
      FROM ({_OWNED_ENTRIES}))
WHERE byline <> '' GROUP BY byline HAVING stars > 0"""

TRENDING_FEEDS = """
SELECT f.feed_url,
       count(*) FILTER (e.changed_at >= TIMESTAMPTZ '2024-12-25 00:00:00+00') AS recent_stars,
       count(*) FILTER (e.changed_at < TIMESTAMPTZ '2024-12-25 00:00:00+00') AS earlier_stars,
       (recent_stars + 1) / (earlier_stars / 4 + 1) AS growth
FROM entries e JOIN feeds f ON f.id = e.feed_id
WHERE e.starred AND f.feed_url <> '' AND e.changed_at >= TIMESTAMPTZ '2024-11-27 00:00:00+00'
  AND e.changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY f.feed_url"""

SHARED_STARS = f"""
SELECT url, first(title ORDER BY id) FILTER (starred) AS title,
       count(DISTINCT user_id) FILTER (starred) AS starrers, count(DISTINCT user_id) AS receivers,
       starrers / receivers AS star_share, min(changed_at) FILTER (starred) AS first_changed_at,
       max(changed_at) FILTER (starred) AS last_changed_at
FROM ({_OWNED_ENTRIES}) WHERE url <> '' GROUP BY url HAVING starrers >= 2"""

MISSED_STARS = f"""
WITH held AS (
    SELECT user_id, url, max(id) AS entry_id, first(title ORDER BY id DESC) AS title,
           bool_or(starred IS TRUE) AS has_star
    FROM ({_OWNED_ENTRIES}) WHERE url <> '' GROUP BY user_id, url
), counted AS (
    SELECT *, count(*) FILTER (has_star) OVER (PARTITION BY url) AS starrers FROM held
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY starrers DESC, entry_id DESC) AS position,
       url, entry_id, title, starrers
FROM counted WHERE starrers > 0 AND NOT has_star
QUALIFY position <= 10"""

EARLY_STARRERS = f"""
WITH times AS (
    SELECT user_id, url, min(changed_at) AS moment FROM ({_OWNED_ENTRIES})
    WHERE starred AND changed_at IS NOT NULL AND url <> '' GROUP BY user_id, url
), compared AS (
    SELECT a.user_id, count(*) AS people, count(*) FILTER (b.moment < a.moment) AS earlier,
           count(*) FILTER (b.moment > a.moment) AS later
    FROM times a JOIN times b USING (url) GROUP BY a.user_id, url
)
SELECT user_id, count(*) AS articles, count(*) FILTER (people > 1) AS shared_articles,
       count(*) FILTER (people > 1 AND earlier = 0) AS firsts, sum(later)::BIGINT AS later_stars
FROM compared GROUP BY user_id"""

WEEKLY_DIGEST = f"""
WITH articles AS (
    SELECT date_trunc('week', timezone('UTC', changed_at))::DATE AS week_start, url,
           first(title ORDER BY id) AS title, count(DISTINCT user_id) AS starrers,
           max(changed_at) AS last_changed_at
    FROM ({_OWNED_ENTRIES})
    WHERE starred AND changed_at IS NOT NULL AND url <> '' GROUP BY week_start, url
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY starrers DESC, last_changed_at DESC, url) AS position,
       url, title, starrers, last_changed_at
FROM articles QUALIFY position <= 20"""

FEED_CADENCE = """
WITH times AS (
    SELECT DISTINCT feed_id, published_at FROM entries
    WHERE published_at BETWEEN TIMESTAMPTZ '2000-01-01 00:00:00+00'
                           AND TIMESTAMPTZ '2025-01-01 00:00:00+00'
), gaps AS (
    SELECT *, epoch_us(published_at)
              - lag(epoch_us(published_at)) OVER (PARTITION BY feed_id ORDER BY published_at) AS gap
    FROM times
), paces AS (
    SELECT feed_id, max(published_at) AS last_published_at, median(gap / 3600e6) AS median_gap_hours
    FROM gaps GROUP BY feed_id
)
SELECT f.id AS feed_id,
       (SELECT count(*) FROM entries e WHERE e.feed_id = f.id) AS entry_count,
       (SELECT count(*) FROM entries e WHERE e.feed_id = f.id AND e.starred) AS star_count,
       last_published_at, median_gap_hours,
       coalesce(last_published_at < TIMESTAMPTZ '2024-10-03 00:00:00+00', true) AS dormant
FROM feeds f LEFT JOIN paces p ON p.feed_id = f.id"""

READING_ROLLUP = f"""
SELECT ['month_label', 'month', 'label', 'total'][grouping(month, label) + 1] AS level,
       month, label, count(*) AS entry_count, count(*) FILTER (starred) AS star_count,
       count(DISTINCT user_id) FILTER (starred) AS starrers
FROM (SELECT strftime(timezone('UTC', e.changed_at), '%Y-%m') AS month, {LABEL} AS label,
             e.starred, f.user_id
      FROM entries e
      LEFT JOIN feeds f ON f.id = e.feed_id
      LEFT JOIN categories c ON c.id = f.category_id)
GROUP BY CUBE (month, label) HAVING count(*) > 0"""

READER_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', changed_at))::DATE AS first_day
    FROM ({_OWNED_ENTRIES}) WHERE starred AND changed_at IS NOT NULL
), counted AS (
    SELECT cohort, date_diff('month', cohort, first_day) AS months_later, count(*) AS active_users
    FROM (SELECT *, min(first_day) OVER (PARTITION BY user_id) AS cohort FROM active)
    GROUP BY cohort, months_later
)
SELECT *, first(active_users) OVER (PARTITION BY cohort ORDER BY months_later) AS cohort_users,
       active_users / cohort_users AS retention
FROM counted"""

# Exact baselines for the approximate reports, which tests check against their error bounds.

EXACT_SITE_REACH = """
SELECT lower(regexp_extract(e.url, '(?i)^https?://([^/?#:]*)', 1)) AS host, count(*) AS entry_count,
       count(DISTINCT e.url) AS articles, count(DISTINCT f.user_id) AS receivers,
       count(DISTINCT f.user_id) FILTER (e.starred) AS starrers
FROM entries e LEFT JOIN feeds f ON f.id = e.feed_id WHERE host <> '' GROUP BY host"""

EXACT_ACTIVE_STARRERS = f"""
WITH stars AS (
    SELECT timezone('UTC', changed_at)::DATE AS day, user_id
    FROM ({_OWNED_ENTRIES}) WHERE starred AND changed_at IS NOT NULL
)
SELECT d.day, count(*) FILTER (s.day = d.day) AS stars,
       count(DISTINCT user_id) FILTER (s.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (s.day > d.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT day FROM stars) d JOIN stars s ON s.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day"""

SORTED_STAR_DELAYS = f"""
SELECT {LABEL} AS label,
       list_sort(list((epoch_us(e.changed_at) - epoch_us(e.published_at)) // 1000000)) AS delays
FROM entries e LEFT JOIN feeds f ON f.id = e.feed_id LEFT JOIN categories c ON c.id = f.category_id
WHERE e.starred AND e.changed_at >= e.published_at GROUP BY label"""

ENTRIES_PER_ADDRESS = """
SELECT f.feed_url, count(*) AS entry_count
FROM entries e JOIN feeds f ON f.id = e.feed_id WHERE f.feed_url <> '' GROUP BY f.feed_url"""


def with_changes_applied(query: str, *table_names: str) -> str:
    """Wrap `query` in CTEs so that it reads the named tables with their change logs applied."""
    merge_queries = {"feeds": MERGED_FEEDS, "entries": MERGED_ENTRIES}
    merged_ctes = ", ".join(
        f"merged_{name} AS ({merge_queries[name]})" for name in table_names
    )
    alias_ctes = ", ".join(
        f"{name} AS (SELECT * FROM merged_{name})" for name in table_names
    )
    return (
        f"WITH {merged_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"
    )


PURGED_ROWS = """
WITH gone_feeds AS (
    SELECT id FROM (SELECT id, user_id FROM feeds UNION SELECT feed_id, user_id FROM feed_changes)
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
), gone_entries AS (
    SELECT id
    FROM (SELECT id, feed_id FROM entries UNION SELECT entry_id, feed_id FROM entry_changes)
    WHERE feed_id IN (FROM gone_feeds)
), gone_icons AS (
    SELECT icon_id FROM feed_icons GROUP BY icon_id HAVING bool_and(feed_id IN (FROM gone_feeds))
), removed(table_name, row_id) AS (
    SELECT 'categories', id FROM categories
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
    UNION ALL SELECT 'feeds', id FROM feeds WHERE id IN (FROM gone_feeds)
    UNION ALL SELECT 'feed_icons', feed_id FROM feed_icons WHERE feed_id IN (FROM gone_feeds)
    UNION ALL SELECT 'feed_changes', feed_id FROM feed_changes WHERE feed_id IN (FROM gone_feeds)
    UNION ALL SELECT 'entries', id FROM entries WHERE id IN (FROM gone_entries)
    UNION ALL SELECT 'entry_changes', entry_id FROM entry_changes
    WHERE entry_id IN (FROM gone_entries)
    UNION ALL SELECT 'icons', id FROM icons WHERE id IN (FROM gone_icons)
)
SELECT *, count(*) AS removed_rows FROM removed GROUP BY table_name, row_id"""

ARCHIVED_ENTRIES = """
SELECT *,
       CASE WHEN starred THEN NULL
            WHEN changed_at < TIMESTAMPTZ '2024-07-15 00:00:00+00' THEN 1
            WHEN changed_at < TIMESTAMPTZ '2024-10-15 00:00:00+00' THEN 2 END AS archived_run,
       CASE WHEN archived_run IS NOT NULL
            THEN date_trunc('month', timezone('UTC', changed_at))::DATE END AS archive_month
FROM entries"""
