-- One row per part, account and feature, with timestamps as whole seconds since 1970.
SELECT * FROM (
    SELECT part, acct_id, COLUMNS(* EXCLUDE (part, acct_id, first_txn, last_txn))::DOUBLE,
        epoch(date_trunc('second', first_txn)) AS first_txn, epoch(date_trunc('second', last_txn)) AS last_txn
    FROM {features_by_part}
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (part, acct_id))))
