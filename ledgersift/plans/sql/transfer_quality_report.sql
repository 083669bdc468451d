-- The faults of each delivery.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY from_acct, to_acct, from_acct_type, to_acct_type, txn_amt, txn_date, txn_time,
            currency_type, channel_type, memo
        ORDER BY load_day
    ) AS copy_no
    FROM transfers
),
raw_faults AS (
    SELECT
        load_day,
        count(*) - count(*) FILTER (
            regexp_full_match(txn_amt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(txn_amt AS DOUBLE))
        ) AS bad_amount_rows,
        count(*) FILTER (copy_no > 1) AS repeated_rows
    FROM numbered
    GROUP BY load_day
)
SELECT
    load_day,
    count(*) AS row_count,
    count(*) FILTER (from_acct IS NULL OR to_acct IS NULL) AS missing_key_rows,
    bad_amount_rows,
    count(*) FILTER (amount < 0) AS negative_amount_rows,
    count(*) FILTER (txn_ts IS NULL) AS no_time_rows,
    count(*) FILTER (txn_hour IS NULL) AS no_hour_rows,
    count(*) FILTER (channel_type = '-1') AS unknown_channel_rows,
    count(*) FILTER (txn_date < load_day) AS late_rows,
    max(load_day - txn_date) AS max_lag_days,
    repeated_rows
FROM ingest_transfers JOIN raw_faults USING (load_day)
GROUP BY ALL
