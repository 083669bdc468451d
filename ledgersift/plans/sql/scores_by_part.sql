-- Each model's score for each part and account. The including file supplies inputs and nodes.
SELECT
    part, model_id, acct_id, is_newest,
    coalesce(total, 0) AS margin,
    1 / (1 + exp(-margin)) AS probability,
    threshold,
    (probability >= threshold)::INT AS label
FROM (SELECT * FROM model_thresholds, (SELECT DISTINCT part, acct_id FROM inputs))
LEFT JOIN (
    SELECT part, model_id, acct_id, sum(node_value ORDER BY tree_no) AS total
    FROM {walks_by_part}
    WHERE feature IS NULL
    GROUP BY ALL
) USING (part, model_id, acct_id)
