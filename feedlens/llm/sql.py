"""Reference DuckDB queries that the tests use to validate the Spark corpus jobs."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingled
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, (SELECT count(*) FROM shingled s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(other) AS component_id, min(other) = doc_id AS kept
FROM reached r GROUP BY doc_id"""

BEST_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, item_id, text FROM benchmark
), terms AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE is_document GROUP BY id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings
), scores AS (
    SELECT q.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // terms)))
    )::BIGINT AS score
    FROM terms q JOIN postings USING (term), totals WHERE NOT is_document GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
