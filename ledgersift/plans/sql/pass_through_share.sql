-- Money that leaves within an hour of money coming in.
SELECT
    acct_id,
    count(*) AS out_legs,
    sum(amount) AS out_amt,
    count(*) FILTER (wait <= 3600) AS quick_legs,
    coalesce(sum(amount) FILTER (wait <= 3600), 0) AS quick_amt,
    quick_amt / out_amt AS quick_share,
    avg(wait) AS avg_wait_seconds
FROM (
    SELECT *, (epoch_us(txn_ts) - max(epoch_us(txn_ts)) FILTER (direction = 'in') OVER timeline) / 1e6 AS wait
    FROM account_legs
    WHERE txn_ts IS NOT NULL AND amount > 0 AND is_self = 0
    WINDOW timeline AS (PARTITION BY acct_id, currency_type ORDER BY txn_ts)
)
WHERE direction = 'out'
GROUP BY acct_id
