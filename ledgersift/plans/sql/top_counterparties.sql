-- Each account's three most frequent counterparties.
SELECT
    acct_id,
    (row_number() OVER (PARTITION BY acct_id ORDER BY count(*) DESC, counterparty))::INT AS counterparty_rank,
    counterparty,
    count(*) AS legs,
    coalesce(sum(amount) FILTER (direction = 'out'), 0) AS sent_amt,
    coalesce(sum(amount) FILTER (direction = 'in'), 0) AS received_amt,
    min(txn_date) AS first_date,
    max(txn_date) AS last_date
FROM account_legs
WHERE counterparty <> acct_id
GROUP BY acct_id, counterparty
QUALIFY counterparty_rank <= 3
