-- Runs of legs with at most 30 minutes between them.
WITH marked AS (
    SELECT *, txn_ts > lag(txn_ts) OVER (PARTITION BY acct_id ORDER BY txn_ts) + INTERVAL 30 MINUTE AS follows_a_pause
    FROM account_legs
    WHERE txn_ts IS NOT NULL
)
SELECT
    acct_id, min(txn_ts) AS session_start, max(txn_ts) AS session_end, count(*) AS legs,
    coalesce(sum(amount) FILTER (direction = 'in'), 0) AS in_amt,
    coalesce(sum(amount) FILTER (direction = 'out'), 0) AS out_amt
FROM (SELECT *, count(*) FILTER (follows_a_pause) OVER (PARTITION BY acct_id ORDER BY txn_ts) AS session_no FROM marked)
GROUP BY acct_id, session_no
