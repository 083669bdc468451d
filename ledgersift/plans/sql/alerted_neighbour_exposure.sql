-- Each account's direct dealings with alerted accounts.
WITH dealings AS (
    SELECT leg.*, alert_flag = 1 AS is_exposed
    FROM account_legs AS leg JOIN label_accounts AS other ON other.acct_id = counterparty
    WHERE is_self = 0
)
SELECT
    acct_id,
    alert_flag,
    count(DISTINCT counterparty) AS neighbours,
    count(DISTINCT counterparty) FILTER (is_exposed) AS alerted_neighbours,
    coalesce(alerted_neighbours / nullif(neighbours, 0), 0) AS alerted_share,
    coalesce(sum(amount) FILTER (is_exposed AND direction = 'in'), 0) AS amt_from_alerted,
    coalesce(sum(amount) FILTER (is_exposed AND direction = 'out'), 0) AS amt_to_alerted
FROM label_accounts LEFT JOIN dealings USING (acct_id)
GROUP BY acct_id, alert_flag
