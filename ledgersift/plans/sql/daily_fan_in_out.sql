-- Payers and payees per account and day, and the strangers among them.
SELECT
    acct_id,
    txn_date,
    count(DISTINCT counterparty) FILTER (direction = 'in') AS payers,
    count(DISTINCT counterparty) FILTER (direction = 'out') AS payees,
    count(DISTINCT counterparty) FILTER (direction = 'in' AND is_new) AS new_payers,
    count(DISTINCT counterparty) FILTER (direction = 'out' AND is_new) AS new_payees
FROM (
    SELECT *, txn_date = min(txn_date) OVER (PARTITION BY acct_id, counterparty) AS is_new
    FROM account_legs
    WHERE counterparty <> acct_id
)
GROUP BY acct_id, txn_date
