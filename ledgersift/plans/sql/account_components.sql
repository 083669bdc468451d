-- Each account's connected component.
WITH RECURSIVE lowest(acct_id, component_id) USING KEY (acct_id) AS (
    SELECT DISTINCT acct_id, acct_id FROM account_legs
    UNION ALL
    SELECT dst, min(lowest.component_id)
    FROM lowest
    JOIN account_neighbours ON src = lowest.acct_id
    JOIN recurring.lowest AS held ON held.acct_id = dst AND lowest.component_id < held.component_id
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
