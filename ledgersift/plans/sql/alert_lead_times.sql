-- When the newest model would first have flagged each reported account.
WITH earlier AS (
    SELECT *
    FROM account_legs
    JOIN (SELECT acct_id, min(load_day) AS report_day FROM clean_alerts GROUP BY acct_id) USING (acct_id)
    WHERE load_day < report_day
),
scorings AS (SELECT DISTINCT acct_id, report_day, load_day AS part FROM earlier),
parted_legs AS (SELECT * FROM scorings JOIN earlier USING (acct_id) WHERE load_day <= part),
inputs AS (SELECT * FROM {numbers_by_part}),
nodes AS (SELECT * FROM scoring_nodes WHERE is_newest)
SELECT
    acct_id,
    report_day,
    count(*) AS scored_days,
    count(*) FILTER (label = 1) AS flagged_days,
    min(part) FILTER (label = 1) AS first_flag_day,
    report_day - first_flag_day AS lead_days,
    arg_max(probability, part) AS last_probability
FROM {scores_by_part} JOIN scorings USING (acct_id, part)
WHERE is_newest
GROUP BY acct_id, report_day
