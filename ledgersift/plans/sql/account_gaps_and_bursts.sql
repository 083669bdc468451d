-- Pauses between legs, and the most legs in any hour and any day.
SELECT
    acct_id, count(*) AS timed_legs, min(gap) AS min_gap_seconds, median(gap) AS median_gap_seconds,
    max(gap) AS max_gap_seconds, max(in_hour) AS peak_1h, max(in_day) AS peak_24h
FROM (
    SELECT
        acct_id,
        (micros - lag(micros) OVER timeline) / 1e6 AS gap,
        count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour,
        count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND 86399999999 FOLLOWING) AS in_day
    FROM (SELECT acct_id, epoch_us(txn_ts) AS micros FROM account_legs WHERE txn_ts IS NOT NULL)
    WINDOW timeline AS (PARTITION BY acct_id ORDER BY micros)
)
GROUP BY acct_id
