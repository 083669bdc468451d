-- One row per account and feature, timestamps included.
WITH parted_legs AS (SELECT 0 AS part, * FROM account_legs)
SELECT acct_id, feature, value, feature IN ('first_txn', 'last_txn') AS is_time FROM {numbers_by_part}
