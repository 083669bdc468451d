-- The rings of alerted accounts as delivered by each snapshot day, set against those of the day before.
WITH RECURSIVE snapshots AS (
    SELECT load_day AS snapshot_day, lag(load_day) OVER (ORDER BY load_day) AS day_before
    FROM (SELECT DISTINCT load_day FROM transfers WHERE load_day % 30 = 0)
),
ties AS (
    SELECT DISTINCT snapshot_day, leg.acct_id, counterparty
    FROM account_legs AS leg
    JOIN clean_alerts AS own ON own.acct_id = leg.acct_id
    JOIN clean_alerts AS other ON other.acct_id = counterparty
    JOIN snapshots ON snapshot_day >= greatest(leg.load_day, own.load_day, other.load_day)
    WHERE leg.acct_id <> counterparty
),
reached(snapshot_day, acct_id, other) AS (
    SELECT snapshot_day, acct_id, acct_id FROM ties
    UNION
    SELECT ties.snapshot_day, reached.acct_id, counterparty
    FROM reached JOIN ties ON ties.snapshot_day = reached.snapshot_day AND ties.acct_id = other
),
members AS (
    SELECT snapshot_day, acct_id, min(other) AS ring_id, count(*) AS size FROM reached GROUP BY ALL
)
SELECT
    own.snapshot_day, own.ring_id,
    count(*) AS accounts,
    count(DISTINCT earlier.ring_id) AS previous_rings,
    first(earlier.ring_id ORDER BY earlier.size DESC NULLS LAST, earlier.ring_id) AS previous_ring_id,
    count(*) - count(earlier.ring_id) AS added_accounts,
    CASE
        WHEN previous_rings = 0 THEN 'new'
        WHEN previous_rings > 1 THEN 'merged'
        WHEN added_accounts > 0 THEN 'grown'
        ELSE 'unchanged'
    END AS status
FROM members AS own
JOIN snapshots USING (snapshot_day)
LEFT JOIN members AS earlier ON earlier.snapshot_day = day_before AND earlier.acct_id = own.acct_id
GROUP BY own.snapshot_day, own.ring_id
