-- Distinct counterparties, and the share of the most frequent.
SELECT
    acct_id,
    count(DISTINCT counterparty) AS counterparty_nunique,
    count(DISTINCT counterparty) FILTER (direction = 'in') AS payer_nunique,
    count(DISTINCT counterparty) FILTER (direction = 'out') AS payee_nunique,
    coalesce(max(pair_legs) / nullif(count(counterparty), 0), 0) AS top_counterparty_share
FROM (SELECT *, count(counterparty) OVER (PARTITION BY acct_id, counterparty) AS pair_legs FROM account_legs)
GROUP BY acct_id
