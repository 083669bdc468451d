-- The legs of alerted accounts from the day of their first report.
SELECT acct_id, direction, counterparty, amount, currency_type, txn_date, txn_ts, alert_day
FROM account_legs JOIN label_accounts USING (acct_id)
WHERE alert_flag = 1 AND coalesce(txn_date >= alert_day, true)
