WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM placed
    QUALIFY place >= least(n, 5)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT src, dst
    FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
