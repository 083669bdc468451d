-- The features of each account over all its legs.
WITH parted_legs AS (SELECT 0 AS part, * FROM account_legs)
SELECT * EXCLUDE (part) FROM {features_by_part}
