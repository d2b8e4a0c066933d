"""Reference DuckDB queries for the site content, used by the tests to validate the Spark jobs."""

from feedlens.plans.sql import (
    FEED_CATALOG,
    RECENT_FEEDS,
    RECENT_STARS,
    USER_SUMMARY,
    USER_TOP_STARS,
)

SITE_RECORDS = f"""
SELECT 'user' AS kind, row_number() OVER (ORDER BY user_name NULLS LAST, user_id) AS position, *
FROM ({USER_SUMMARY})
UNION ALL BY NAME SELECT 'new_feed' AS kind, * FROM ({RECENT_FEEDS})
UNION ALL BY NAME SELECT 'new_star' AS kind, * FROM ({RECENT_STARS})
UNION ALL BY NAME
SELECT 'shelf_feed' AS kind, *,
       row_number() OVER (
           PARTITION BY user_id
           ORDER BY feed_category NULLS LAST, feed_title NULLS LAST, feed_id, icon_id) AS position
FROM ({FEED_CATALOG})
UNION ALL BY NAME
SELECT 'shelf_star' AS kind, starred_order AS position, * FROM ({USER_TOP_STARS})"""

DISPLAY_ITEMS = f"""
SELECT kind, user_id, position,
       CASE WHEN kind = 'user'
            THEN coalesce(user_name, 'None') || ' (' || feeds_count || ' 📰 • ' || category_count
                 || ' 🙀 • ' || starred_count || ' ⭐)'
            WHEN kind LIKE '%star'
            THEN coalesce(entry_title, 'None') || ' – ' || coalesce(entry_author, 'None')
            WHEN length(feed_title) > 50 THEN left(feed_title, 50) || '...'
            ELSE feed_title END AS label,
       CASE WHEN kind = 'user' THEN '#user-' || coalesce(user_name, 'None')
            WHEN kind LIKE '%star' THEN coalesce(entry_url, 'None')
            ELSE coalesce(site_url, 'None') END AS href,
       '#user-' || coalesce(user_name, 'None') AS user_anchor,
       CASE WHEN kind LIKE '%feed'
            THEN 'https://reader.example.com/bookmarklet?uri=' || coalesce(feed_url, 'None')
            END AS subscribe_url
FROM ({SITE_RECORDS})"""

_TIMESTAMP_TEXT_TEMPLATE = "replace(strftime(timezone('UTC', {0}), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')"

EXPORTED_RECORDS = f"""
SELECT kind, user_id, CASE WHEN kind = 'user' THEN 1 ELSE position END AS position,
       CASE kind WHEN 'user' THEN 5 WHEN 'new_star' THEN 14 WHEN 'shelf_star' THEN 15
                 ELSE 10 END::BIGINT AS field_count,
       CASE WHEN kind = 'user' THEN user_name WHEN kind LIKE '%star' THEN entry_title
            ELSE feed_title END AS title,
       {_TIMESTAMP_TEXT_TEMPLATE.format("entry_published_at")} AS published_text,
       {_TIMESTAMP_TEXT_TEMPLATE.format("entry_changed_at")} AS changed_text
FROM ({SITE_RECORDS})"""

TITLE_WORDS = r"""
WITH articles AS (
    SELECT url, min(id) AS entry_id, count(*) AS stars,
           regexp_extract_all(lower(first(title ORDER BY id)), '[\p{L}\p{M}\p{N}]+') AS words
    FROM entries WHERE starred AND url <> '' GROUP BY url
), places AS (
    SELECT url, entry_id, stars, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM articles
)
SELECT word, url, entry_id, list(place ORDER BY place) AS positions, stars,
       count(*) OVER (PARTITION BY word) AS word_articles
FROM places GROUP BY word, url, entry_id, stars"""
