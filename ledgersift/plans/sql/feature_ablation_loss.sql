-- The newest model's loss when one feature at a time is replaced with its mean.
WITH means AS (SELECT feature AS part, avg(value) AS mean FROM feature_numbers WHERE NOT is_time GROUP BY feature),
inputs AS (SELECT part, acct_id, feature, if(feature = part, mean, value) AS value FROM feature_numbers, means),
nodes AS (SELECT * FROM scoring_nodes WHERE is_newest)
SELECT
    part AS feature,
    (SELECT count(*) FROM nodes WHERE nodes.feature = part) AS split_count,
    avg(ln(1 + exp((1 - 2 * alert_flag) * base.margin))) AS base_loss,
    avg(ln(1 + exp((1 - 2 * alert_flag) * ablated.margin))) AS ablated_loss,
    count(*) FILTER (base.label <> ablated.label) AS flipped_labels
FROM {scores_by_part} AS ablated JOIN labelled_scores AS base USING (model_id, acct_id)
WHERE base.is_newest
GROUP BY part
