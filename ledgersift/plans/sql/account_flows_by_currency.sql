-- Incoming and outgoing money per account and currency.
SELECT
    acct_id,
    currency_type,
    count(*) FILTER (direction = 'in') AS in_count,
    coalesce(sum(amount) FILTER (direction = 'in'), 0) AS in_amt,
    max(amount) FILTER (direction = 'in') AS in_max,
    count(*) FILTER (direction = 'out') AS out_count,
    coalesce(sum(amount) FILTER (direction = 'out'), 0) AS out_amt,
    max(amount) FILTER (direction = 'out') AS out_max,
    count(*) / sum(count(*)) OVER (PARTITION BY acct_id) AS leg_share
FROM account_legs
GROUP BY acct_id, currency_type
