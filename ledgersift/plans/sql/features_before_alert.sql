-- Features over the legs that precede the account's own first alert.
WITH parted_legs AS (
    SELECT coalesce(txn_date < alert_day, true) AS part, * FROM account_legs JOIN label_accounts USING (acct_id)
)
SELECT * EXCLUDE (part)
FROM {features_by_part}
JOIN (
    SELECT acct_id, alert_flag, alert_day, count(*) FILTER (NOT part) AS dropped_legs FROM parted_legs GROUP BY ALL
) USING (acct_id)
WHERE part
