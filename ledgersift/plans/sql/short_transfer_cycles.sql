-- Cycles of two and of three links through each account.
SELECT acct_id, count(*) FILTER (steps = 2) AS two_cycles, count(*) FILTER (steps = 3) AS three_cycles
FROM (
    SELECT a.src AS acct_id, 2 AS steps
    FROM account_links AS a JOIN account_links AS b ON b.src = a.dst AND b.dst = a.src
    UNION ALL
    SELECT a.src, 3
    FROM account_links AS a
    JOIN account_links AS b ON b.src = a.dst
    JOIN account_links AS c ON c.src = b.dst AND c.dst = a.src
)
GROUP BY acct_id
