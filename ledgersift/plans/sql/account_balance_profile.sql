-- Each account's balance on every day of the transfers, summarised per currency.
WITH entries AS (
    SELECT acct_id, currency_type, txn_date, CASE direction WHEN 'in' THEN amount ELSE -amount END AS change
    FROM account_legs
    UNION ALL
    SELECT
        nullif(regexp_replace(acct, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), ''),
        if(coalesce(currency_type, '') IN ('', 'UNK', 'NA', 'N/A', 'NULL', 'None', 'nan'), '-1', currency_type),
        NULL,
        CASE
            WHEN regexp_full_match(balance, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(balance AS DOUBLE))
            THEN try_cast(balance AS DOUBLE)
            ELSE 0
        END
    FROM opening_balances
),
calendar AS (
    SELECT unnest(generate_series(min(txn_date), max(txn_date))) AS today FROM transfers
),
daily AS (
    SELECT
        acct_id, currency_type, today,
        coalesce(sum(change) FILTER (txn_date IS NULL), 0) AS opening_amt,
        round(opening_amt + coalesce(sum(change) FILTER (txn_date <= today), 0), 2) AS balance
    FROM entries, calendar
    WHERE acct_id IS NOT NULL
    GROUP BY acct_id, currency_type, today
)
SELECT
    acct_id, currency_type, any_value(opening_amt) AS opening_amt,
    arg_max(balance, today) AS closing_amt,
    min(balance) AS min_balance,
    max(balance) AS max_balance,
    avg(balance) AS avg_balance,
    count(*) FILTER (balance < 0) AS overdrawn_days
FROM daily
GROUP BY acct_id, currency_type
