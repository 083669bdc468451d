-- Totals per day and currency, and whether the latest delivery touched the day.
SELECT
    txn_date,
    currency_type,
    count(*) AS txn_count,
    sum(amount) AS total_amt,
    len(list_distinct(list(from_acct) || list(to_acct))) AS accounts,
    count(*) FILTER (load_day > txn_date) AS late_count,
    txn_date IN (SELECT txn_date FROM transfers QUALIFY load_day = max(load_day) OVER ()) AS is_restated
FROM ingest_transfers
GROUP BY txn_date, currency_type
