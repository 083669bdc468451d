-- Twenty steps of personalised PageRank from the alerted accounts.
WITH RECURSIVE shares AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM account_links),
seeds AS (
    SELECT acct_id, alert_flag, alert_flag / greatest(sum(alert_flag) OVER (), 1) AS seed,
        acct_id NOT IN (SELECT src FROM shares) AS is_dead_end
    FROM label_accounts
),
spread AS (
    SELECT *, 0 AS step, seed AS risk FROM seeds
    UNION ALL
    SELECT acct_id, alert_flag, seed, is_dead_end, step + 1,
        0.15 * seed + 0.85 * (sum(if(is_dead_end, risk, 0)) OVER () * seed + coalesce(inflow, 0))
    FROM spread
    LEFT JOIN (
        SELECT dst, sum(risk * share) AS inflow FROM spread JOIN shares ON src = acct_id GROUP BY dst
    ) ON dst = acct_id
    WHERE step < 20
)
SELECT acct_id, alert_flag, risk FROM spread WHERE step = 20
