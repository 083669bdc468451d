-- One row per requested account and feature: its own value, or the mean if the account is unseen.
SELECT acct_id, feature, own.feature IS NULL AS is_imputed, if(is_imputed, mean, own.value) AS value
FROM (
    SELECT *
    FROM (SELECT DISTINCT acct_id FROM clean_roster WHERE acct_id IS NOT NULL),
        (SELECT feature, avg(value) AS mean FROM feature_numbers GROUP BY feature)
)
LEFT JOIN feature_numbers AS own USING (acct_id, feature)
