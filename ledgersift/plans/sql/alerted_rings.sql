-- Connected groups of alerted accounts, and their money.
WITH RECURSIVE lowest(acct_id, ring_id) USING KEY (acct_id) AS (
    SELECT acct_id, acct_id FROM label_accounts WHERE alert_flag = 1
    UNION ALL
    SELECT dst, min(lowest.ring_id)
    FROM lowest
    JOIN account_neighbours ON src = lowest.acct_id
    JOIN recurring.lowest AS held ON held.acct_id = dst AND lowest.ring_id < held.ring_id
    GROUP BY dst
)
SELECT
    own.ring_id,
    count(DISTINCT own.acct_id) AS accounts,
    min(alert_day) AS first_alert_day,
    coalesce(sum(amount) FILTER (direction = 'out' AND other.ring_id = own.ring_id), 0) AS internal_amt,
    coalesce(sum(amount) FILTER (direction = 'in' AND other.ring_id IS NULL), 0) AS in_amt,
    coalesce(sum(amount) FILTER (direction = 'out' AND other.ring_id IS NULL), 0) AS out_amt
FROM lowest AS own
JOIN label_accounts USING (acct_id)
JOIN account_legs USING (acct_id)
LEFT JOIN lowest AS other ON other.acct_id = counterparty
GROUP BY own.ring_id
HAVING accounts > 1
