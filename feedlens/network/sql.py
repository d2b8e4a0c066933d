"""Brute-force DuckDB reference queries that the tests compare the Spark network reports against.

These queries intentionally compare all pairs, so they are only suitable for small tables.
"""

from feedlens.plans.sql import FEED_STEPS, NORMALIZED_ADDRESS

_FOLLOWS = """
follows AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS shelf_size,
           count(*) OVER (PARTITION BY feed_url) AS followers
    FROM (SELECT DISTINCT user_id, feed_url FROM feeds WHERE user_id IS NOT NULL AND feed_url <> '')
)"""

OVERLAPPING_READERS = f"""
WITH {_FOLLOWS}
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
       shared / (a.shelf_size + b.shelf_size - shared) AS similarity
FROM follows a JOIN follows b ON a.feed_url = b.feed_url AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.shelf_size, b.shelf_size HAVING shared >= 3"""

SIMILAR_READERS = f"SELECT * FROM ({OVERLAPPING_READERS}) WHERE similarity >= 0.5"

LOOSELY_SIMILAR_READERS = (
    f"SELECT * FROM ({OVERLAPPING_READERS}) WHERE similarity >= 0.3"
)

_NEIGHBOURS = f"""
links AS (
    SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS other
    FROM ({SIMILAR_READERS})
)"""

FEED_SUGGESTIONS = f"""
WITH {_NEIGHBOURS}, {_FOLLOWS}, candidates AS (
    SELECT l.user_id, f.feed_url, count(*) AS neighbours, f.followers, min(l.other) AS via_user_id
    FROM links l JOIN follows f ON f.user_id = l.other
    ANTI JOIN follows own ON own.user_id = l.user_id AND own.feed_url = f.feed_url
    GROUP BY l.user_id, f.feed_url, f.followers
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY neighbours DESC, followers DESC, feed_url) AS position,
       feed_url, neighbours, followers, via_user_id
FROM candidates QUALIFY position <= 10"""

READER_CIRCLES = f"""
WITH RECURSIVE {_NEIGHBOURS}, {_FOLLOWS}, reach(user_id, other) AS (
    SELECT user_id, user_id FROM follows
    UNION
    SELECT r.user_id, l.other FROM reach r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS circle_id, count(*) AS circle_size FROM reach GROUP BY user_id"""

RELATED_FEEDS = f"""
WITH {_FOLLOWS}, pairs AS (
    SELECT a.feed_url, b.feed_url AS related_url, count(*) AS shared,
           shared / (a.followers + b.followers - shared) AS similarity
    FROM follows a JOIN follows b ON a.user_id = b.user_id AND a.feed_url <> b.feed_url
    GROUP BY a.feed_url, b.feed_url, a.followers, b.followers HAVING shared >= 2
)
SELECT feed_url,
       row_number() OVER (
           PARTITION BY feed_url ORDER BY similarity DESC, shared DESC, related_url) AS position,
       related_url, shared, similarity
FROM pairs QUALIFY position <= 10"""

FEED_BUNDLES = f"""
WITH {_FOLLOWS}, shares AS (
    SELECT *, followers / n AS part
    FROM (SELECT *, count(DISTINCT user_id) OVER () AS n FROM follows) WHERE followers >= 5
), sets AS (
    SELECT a.feed_url AS url_1, b.feed_url AS url_2, NULL AS url_3, a.n, a.part * b.part AS chance
    FROM shares a JOIN shares b ON b.user_id = a.user_id AND b.feed_url > a.feed_url
    UNION ALL
    SELECT a.feed_url, b.feed_url, c.feed_url, a.n, a.part * b.part * c.part
    FROM shares a JOIN shares b ON b.user_id = a.user_id AND b.feed_url > a.feed_url
    JOIN shares c ON c.user_id = b.user_id AND c.feed_url > b.feed_url
)
SELECT url_1, url_2, url_3, count(*) AS followers, count(*) / n / chance AS lift
FROM sets GROUP BY url_1, url_2, url_3, n, chance HAVING count(*) >= greatest(5, n / 1000)"""

FEED_RANK = f"""
WITH RECURSIVE {_FOLLOWS}, edges AS (
    SELECT 'u' || user_id AS source, 'a' || feed_url AS target, shelf_size AS degree FROM follows
    UNION ALL
    SELECT 'a' || feed_url, 'u' || user_id, followers FROM follows
), scores(step, node, score) AS (
    SELECT DISTINCT 0, source, 1 / (SELECT count(DISTINCT source) FROM edges) FROM edges
    UNION ALL
    SELECT step + 1, target,
           0.15 / (SELECT count(DISTINCT source) FROM edges) + 0.85 * sum(score / degree)
    FROM scores JOIN edges ON source = node WHERE step < 20 GROUP BY step, target
)
SELECT DISTINCT feed_url, followers, score
FROM follows JOIN scores ON node = 'a' || feed_url AND step = 20"""

PUBLICATION_IDENTITY = f"""
WITH RECURSIVE addresses AS (
    SELECT id, 'feed ' || {NORMALIZED_ADDRESS.format("feed_url")} AS address FROM feeds
    UNION ALL
    SELECT id, 'site ' || {NORMALIZED_ADDRESS.format("site_url")} FROM feeds
), links AS (
    SELECT DISTINCT a.address, b.address AS other FROM addresses a JOIN addresses b USING (id)
), reach(address, id) AS (
    SELECT address, min(id) FROM addresses GROUP BY address
    UNION
    SELECT l.other, r.id FROM reach r JOIN links l USING (address)
), members AS (
    SELECT a.id, coalesce(min(r.id), a.id) AS publication_id
    FROM addresses a LEFT JOIN reach r USING (address) GROUP BY a.id
)
SELECT id AS feed_id, publication_id,
       count(DISTINCT user_id) OVER (PARTITION BY publication_id) AS followers
FROM members JOIN feeds USING (id)"""

FEED_MOVES = f"""
WITH RECURSIVE moves AS (
    SELECT change_id, if(op = 'delete', NULL, feed_url) AS target,
           lag(target) OVER (PARTITION BY feed_id ORDER BY change_id NULLS FIRST) AS origin
    FROM ({FEED_STEPS})
), links AS (
    SELECT origin AS feed_url, arg_max(target, change_id) AS next_url FROM moves
    WHERE origin <> '' AND target <> '' AND origin <> target GROUP BY origin
), reach(feed_url, reached) AS (
    SELECT feed_url, next_url FROM links
    UNION
    SELECT r.feed_url, l.next_url FROM reach r JOIN links l ON l.feed_url = r.reached
), stops AS (
    SELECT *, reached NOT IN (SELECT feed_url FROM links) AS is_end FROM reach
)
SELECT feed_url, next_url, min(reached) FILTER (is_end) AS final_url,
       CASE WHEN final_url IS NOT NULL THEN count(*) END AS hops, final_url IS NULL AS in_loop
FROM links JOIN stops USING (feed_url) GROUP BY feed_url, next_url"""
