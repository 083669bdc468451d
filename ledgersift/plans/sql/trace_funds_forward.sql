-- The earliest time at which money from an alerted account could have reached each account.
WITH RECURSIVE reached(acct_id, reached_at) USING KEY (acct_id) AS (
    SELECT acct_id, TIMESTAMP '2020-01-01' + to_days(alert_day - 30) FROM label_accounts WHERE alert_day IS NOT NULL
    UNION ALL
    SELECT to_acct, min(txn_ts)
    FROM reached
    JOIN ingest_transfers ON from_acct = reached.acct_id AND txn_ts >= reached.reached_at
    LEFT JOIN recurring.reached AS held ON held.acct_id = to_acct
    WHERE amount > 0 AND to_acct IS NOT NULL AND coalesce(txn_ts < held.reached_at, true)
    GROUP BY to_acct
)
SELECT acct_id, reached_at, alert_day IS NOT NULL AS is_source FROM reached JOIN label_accounts USING (acct_id)
