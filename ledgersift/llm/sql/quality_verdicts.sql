WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five FROM placed
),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS covered FROM repeated)
    GROUP BY doc_id
),
stop_words AS (
    SELECT unnest(regexp_extract_all('
        the of and to a in is that it for was on with as be by are this at from or an not have
        der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
        de la le et les des en un du une que est pour qui dans par pas sur au avec ne il
        de la que el en y a los se del las un por con no una su para es al lo como', '\S+')) AS word
),
stops AS (
    SELECT doc_id, count(*) AS n
    FROM placed
    WHERE word IN (SELECT unnest([word, upper(word[1]) || word[2:]]) FROM stop_words)
    GROUP BY doc_id
),
counts AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '^[\s\v]*[-*•][\s\v]'))) AS n_bullet_lines,
        len(list_filter(lines, lambda line: suffix(line, '...') OR suffix(line, '…'))) AS n_ellipsis_lines,
        coalesce(stops.n, 0) AS n_stop_words,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN n_words >= 50 AND n_digits > 0.4 * word_chars THEN 'digits' END,
        CASE WHEN n_capitals > 0.5 * word_chars THEN 'shouting' END,
        CASE WHEN n_words >= 50 AND n_stop_words < 0.05 * n_words THEN 'few_stop_words' END,
        CASE WHEN n_dup_lines > 0.5 * n_lines THEN 'repeated_lines' END,
        CASE WHEN n_words >= 50 AND n_words < 3 * n_lines THEN 'short_lines' END,
        CASE WHEN n_words >= 50 AND n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN n_words >= 50 AND n_ellipsis_lines > 0.3 * n_lines THEN 'ellipsis_lines' END
    ) AS broken_rules
    FROM counts
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    broken_rules = '' AS kept,
    broken_rules
FROM judged
