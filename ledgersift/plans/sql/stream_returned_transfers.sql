-- Payments that come back in the same amount within a day.
SELECT DISTINCT sent.from_acct, sent.to_acct, currency_type, amount, sent.txn_ts AS sent_at, back.txn_ts AS returned_at
FROM ingest_transfers AS sent JOIN ingest_transfers AS back USING (currency_type, amount)
WHERE back.from_acct = sent.to_acct AND back.to_acct = sent.from_acct AND sent.is_self = 0 AND amount > 0
    AND back.txn_ts > sent.txn_ts AND back.txn_ts <= sent.txn_ts + INTERVAL 24 HOUR
