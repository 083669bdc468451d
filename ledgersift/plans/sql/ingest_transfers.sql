-- Transfers with clean keys, codes, amounts, event times and flags.
WITH parsed AS (
    SELECT
        nullif(regexp_replace(COLUMNS('^(from|to)_acct$'), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), ''),
        CASE
            WHEN coalesce(COLUMNS('_type$'), '') IN ('', 'UNK', 'NA', 'N/A', 'NULL', 'None', 'nan') THEN '-1'
            ELSE COLUMNS('_type$')
        END,
        CASE
            WHEN regexp_full_match(txn_amt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(txn_amt AS DOUBLE)
        END AS number,
        CASE
            WHEN regexp_full_match(txn_time, '\d\d?:\d\d?:\d\d?(\.\d{1,6})?')
            THEN try_cast(string_split(txn_time, ':') AS DECIMAL(18, 6)[])
        END AS hms,
        txn_date::HUGEINT * 86400000000 + ((hms[1] * 3600 + hms[2] * 60 + hms[3]) * 1000000)::BIGINT AS micros,
        txn_date, txn_time, load_day
    FROM transfers
)
SELECT
    from_acct, to_acct, from_acct_type, to_acct_type, currency_type, channel_type,
    CASE WHEN isfinite(number) THEN number ELSE 0 END AS amount,
    txn_date,
    CASE
        WHEN micros >= (DATE '0001-01-01' - DATE '2020-01-01') * 86400000000
            AND micros < (DATE '10000-01-01' - DATE '2020-01-01') * 86400000000
        THEN TIMESTAMP '2020-01-01' + to_microseconds(micros::BIGINT)
    END AS txn_ts,
    CASE WHEN txn_time NOT LIKE '%.%' AND hms[1] < 24 AND hms[2] < 60 AND hms[3] < 60 THEN hms[1]::INT END AS txn_hour,
    CASE WHEN txn_hour >= 22 OR txn_hour < 6 THEN 1 ELSE 0 END AS is_night,
    CASE WHEN from_acct = to_acct THEN 1 ELSE 0 END AS is_self,
    load_day
FROM parsed
