WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
),
found AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND second = 'by' THEN 'cc-by'
        WHEN word = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
        WHEN word = 'all' AND second = 'rights' AND third = 'reserved' THEN 'reserved'
    END AS label
    FROM (
        SELECT *, lead(word) OVER onward AS second, lead(word, 2) OVER onward AS third
        FROM placed
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE label IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(label) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
GROUP BY ALL
