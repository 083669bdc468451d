-- The features as they were known on every thirtieth delivery day.
WITH parted_legs AS (
    SELECT * FROM (SELECT DISTINCT load_day AS part FROM transfers WHERE load_day % 30 = 0)
    JOIN account_legs ON load_day <= part
)
SELECT part AS snapshot_day, * EXCLUDE (part) FROM {features_by_part}
