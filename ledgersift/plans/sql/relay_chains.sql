-- Runs of payments in which each hands on nearly all of the one before within a day.
WITH RECURSIVE payments AS (
    SELECT *, row_number() OVER (ORDER BY txn_ts, from_acct, to_acct, amount, currency_type) AS place
    FROM (
        SELECT DISTINCT from_acct, to_acct, currency_type, txn_ts, amount
        FROM ingest_transfers
        WHERE from_acct <> to_acct AND txn_ts IS NOT NULL AND amount > 0
    )
),
linked AS (
    SELECT p.place AS src, q.place AS dst
    FROM payments AS p
    JOIN payments AS q ON q.from_acct = p.to_acct AND q.currency_type = p.currency_type
    WHERE q.txn_ts > p.txn_ts AND q.txn_ts <= p.txn_ts + INTERVAL 24 HOURS
        AND q.amount BETWEEN 0.875::DOUBLE * p.amount AND p.amount
    QUALIFY dst = min(dst) OVER (PARTITION BY src) AND src = max(src) OVER (PARTITION BY dst)
),
steps(head, place, step_no) AS (
    SELECT src, src, 1::BIGINT FROM linked WHERE src NOT IN (SELECT dst FROM linked)
    UNION ALL
    SELECT head, dst, step_no + 1 FROM steps JOIN linked ON src = place
)
SELECT
    from_acct, to_acct, currency_type, txn_ts, amount, step_no,
    count(*) OVER whole AS chain_length,
    arg_min(from_acct, step_no) OVER whole AS origin_acct,
    min(txn_ts) OVER whole AS started_at,
    arg_max(to_acct, step_no) OVER whole AS final_acct
FROM steps JOIN payments USING (place)
WINDOW whole AS (PARTITION BY head)
QUALIFY chain_length >= 3
