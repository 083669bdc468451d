-- Every payment against its payer's strictly earlier payments in the same currency.
SELECT
    acct_id, counterparty, currency_type, txn_ts, amount,
    count(*) OVER history AS prior_count,
    avg(amount) OVER history AS prior_avg,
    max(amount) OVER history AS prior_max,
    amount / (prior_avg + 0.00001) AS amount_to_avg,
    coalesce(amount > prior_max, false) AS is_new_high
FROM account_legs
WHERE direction = 'out' AND txn_ts IS NOT NULL AND amount > 0
WINDOW history AS (
    PARTITION BY acct_id, currency_type ORDER BY epoch_us(txn_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
