-- The newest model's scores before and after the latest delivery, for the accounts that it touched.
WITH legs AS (SELECT *, load_day = (SELECT max(load_day) FROM transfers) AS is_latest FROM account_legs),
touched AS (SELECT * FROM legs QUALIFY bool_or(is_latest) OVER (PARTITION BY acct_id)),
parted_legs AS (SELECT 'new' AS part, * FROM touched UNION ALL SELECT 'old', * FROM touched WHERE NOT is_latest),
inputs AS (SELECT * FROM {numbers_by_part}),
nodes AS (SELECT * FROM scoring_nodes WHERE is_newest)
SELECT
    acct_id,
    max(probability) FILTER (part = 'old') AS old_probability,
    max(label) FILTER (part = 'old') AS old_label,
    max(probability) FILTER (part = 'new') AS new_probability,
    max(label) FILTER (part = 'new') AS new_label,
    CASE new_label - old_label WHEN 1 THEN 'raised' WHEN -1 THEN 'cleared' WHEN 0 THEN 'same' ELSE 'new' END AS outcome
FROM {scores_by_part}
WHERE is_newest
GROUP BY acct_id
