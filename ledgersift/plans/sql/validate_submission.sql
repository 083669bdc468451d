-- The faults of the roster, taken as a submission.
WITH per_key AS (
    SELECT count(*) AS copies, bool_or(label = 0) AND bool_or(label = 1) AS conflicts
    FROM clean_roster
    WHERE acct_id IS NOT NULL
    GROUP BY lower(acct_id)
)
SELECT
    count(*) AS row_count,
    count(*) FILTER (acct_id IS NULL) AS null_key_rows,
    count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS bad_label_rows,
    count(*) FILTER (acct_id IS NULL OR label IS NULL OR label NOT IN (0, 1)) AS bad_rows,
    (SELECT count(*) FROM per_key WHERE copies > 1) AS repeated_keys,
    (SELECT count(*) FROM per_key WHERE conflicts) AS conflicting_keys,
    bad_rows = 0 AS is_valid
FROM clean_roster
