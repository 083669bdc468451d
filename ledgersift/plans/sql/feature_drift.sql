-- The population stability index of each feature between the halves of the history.
WITH parted_legs AS (
    SELECT txn_date <= (SELECT floor((min(txn_date)::BIGINT + max(txn_date)) / 2) FROM transfers) AS part, *
    FROM account_legs
),
numbers AS (
    SELECT part AS is_early, feature, value, round(value, 6) AS rounded
    FROM {numbers_by_part}
    WHERE feature NOT IN ('first_txn', 'last_txn')
),
halves AS (
    SELECT
        feature,
        count(*) FILTER (is_early) AS early_accounts, count(*) FILTER (NOT is_early) AS late_accounts,
        avg(value) FILTER (is_early) AS early_mean, avg(value) FILTER (NOT is_early) AS late_mean,
        list(rounded ORDER BY rounded) FILTER (is_early) AS ascending
    FROM numbers
    GROUP BY feature
    HAVING early_accounts > 0 AND late_accounts > 0
),
edges AS (
    SELECT feature, list(ascending[ceil(k * early_accounts / 10)::BIGINT]) AS edge_values
    FROM halves, range(1, 10) AS deciles(k)
    GROUP BY feature
),
binned AS (
    SELECT feature, len(list_filter(edge_values, lambda edge: edge < rounded)) AS bin,
        count(*) FILTER (is_early) AS early, count(*) FILTER (NOT is_early) AS late
    FROM numbers JOIN edges USING (feature)
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (coalesce(early, 0) + 0.5) / (early_accounts + 5) AS was,
        (coalesce(late, 0) + 0.5) / (late_accounts + 5) AS became
    FROM (SELECT * EXCLUDE (ascending) FROM halves, range(10) AS bins(bin)) LEFT JOIN binned USING (feature, bin)
)
SELECT feature, early_accounts, late_accounts, early_mean, late_mean, sum((became - was) * ln(became / was)) AS psi
FROM shares
GROUP BY ALL
