-- Pearson's coefficient for every two of the features and the label.
WITH variables AS (
    SELECT acct_id, feature, value FROM feature_numbers WHERE NOT is_time
    UNION ALL
    SELECT acct_id, 'alert_flag', alert_flag FROM label_accounts
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    CASE
        WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value)
    END AS correlation,
    count(*) AS accounts
FROM variables AS a JOIN variables AS b ON a.acct_id = b.acct_id AND a.feature < b.feature
GROUP BY feature_a, feature_b
