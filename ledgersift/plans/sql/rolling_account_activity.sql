-- Trailing volumes and counterparties on each active day.
SELECT
    acct_id,
    txn_date,
    count(*) FILTER (age = 0) AS legs_1d,
    count(*) FILTER (age < 7) AS legs_7d,
    count(*) AS legs_30d,
    sum(amount) FILTER (age = 0) AS amt_1d,
    sum(amount) FILTER (age < 7) AS amt_7d,
    sum(amount) AS amt_30d,
    count(DISTINCT counterparty) FILTER (age < 7) AS counterparties_7d
FROM (
    SELECT days.*, days.txn_date::BIGINT - leg.txn_date AS age, amount, counterparty
    FROM (SELECT DISTINCT acct_id, txn_date FROM account_legs) AS days JOIN account_legs AS leg USING (acct_id)
)
WHERE age BETWEEN 0 AND 29
GROUP BY acct_id, txn_date
