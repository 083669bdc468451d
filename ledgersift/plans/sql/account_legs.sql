-- Both sides of every transfer.
SELECT
    acct_id, direction, counterparty, amount, currency_type, channel_type, txn_date, txn_ts, txn_hour,
    is_night, is_self, (channel_type = '-1')::INT AS is_channel_unk, (to_acct_type = '-1')::INT AS is_toacct_unk,
    load_day
FROM (
    SELECT from_acct AS acct_id, 'out' AS direction, to_acct AS counterparty, * FROM ingest_transfers
    UNION ALL
    SELECT to_acct, 'in', from_acct, * FROM ingest_transfers
)
WHERE acct_id IS NOT NULL
