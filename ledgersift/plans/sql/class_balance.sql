-- How the alert list matches the accounts, and the sizes of the classes.
SELECT
    (SELECT count(*) FROM clean_alerts) AS alert_rows,
    (SELECT count(*) - count(acct_id) FROM clean_alerts) AS null_key_rows,
    (SELECT count(DISTINCT acct_id) FROM clean_alerts) AS alert_keys,
    (SELECT count(DISTINCT acct_id) FROM clean_alerts ANTI JOIN label_accounts USING (acct_id)) AS unmatched_keys,
    count(*) AS accounts,
    count(*) FILTER (alert_flag = 1) AS positives,
    count(*) FILTER (alert_flag = 0) AS negatives,
    coalesce(avg(alert_flag), 0) AS positive_share,
    positives + least(positives, negatives) AS trainset_rows
FROM label_accounts
