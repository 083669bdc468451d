-- The three features that raised each flagged account's score most.
WITH flagged AS (SELECT * FROM score_accounts QUALIFY model_id = max(model_id) OVER () AND label = 1),
inputs AS (SELECT probability AS part, * FROM feature_numbers JOIN flagged USING (acct_id)),
nodes AS (SELECT * FROM scoring_nodes WHERE is_newest)
SELECT
    acct_id,
    (row_number() OVER (PARTITION BY acct_id ORDER BY sum(credit) DESC, parent_feature))::INT AS reason_rank,
    parent_feature AS feature,
    sum(credit) AS contribution,
    part AS probability
FROM {walks_by_part}
GROUP BY acct_id, parent_feature, part
HAVING contribution > 0
QUALIFY reason_rank <= 3
