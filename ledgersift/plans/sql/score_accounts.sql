-- Each model's score for each account.
WITH inputs AS (SELECT 0 AS part, * FROM feature_numbers), nodes AS (SELECT * FROM scoring_nodes)
SELECT * EXCLUDE (part, is_newest) FROM {scores_by_part}
