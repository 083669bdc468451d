-- Totals per hour of event time and channel.
SELECT
    date_trunc('hour', txn_ts) AS hour_start, channel_type, count(*) AS txn_count, sum(amount) AS total_amt,
    max(amount) AS max_amt, count(*) FILTER (to_acct_type = '-1') AS unknown_payee_count
FROM ingest_transfers
WHERE txn_ts IS NOT NULL
GROUP BY hour_start, channel_type
