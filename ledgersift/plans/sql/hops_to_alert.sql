-- The nearest alerted account of every account.
WITH RECURSIVE reached(acct_id, hops, nearest_alert) USING KEY (acct_id) AS (
    SELECT acct_id, 0, acct_id FROM label_accounts WHERE alert_flag = 1
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_alert)
    FROM reached JOIN account_neighbours ON src = acct_id
    WHERE dst NOT IN (SELECT acct_id FROM recurring.reached)
    GROUP BY dst
)
SELECT acct_id, hops, nearest_alert FROM label_accounts LEFT JOIN reached USING (acct_id)
