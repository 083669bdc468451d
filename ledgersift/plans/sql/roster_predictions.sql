-- Every roster row with the newest model's score.
WITH inputs AS (SELECT is_imputed AS part, * FROM roster_inputs),
nodes AS (SELECT * FROM scoring_nodes WHERE is_newest)
SELECT
    lower(acct_id) AS acct,
    nullif(note, '') AS note,
    coalesce(probability, 0) AS probability,
    coalesce(scores.label, clean_roster.label, 0) AS label,
    part AS is_imputed
FROM clean_roster LEFT JOIN (SELECT * FROM {scores_by_part} WHERE is_newest) AS scores USING (acct_id)
