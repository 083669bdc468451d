-- Accounts that share at least three and at least half of their counterparties, hubs left out.
WITH sets AS (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS size
    FROM (SELECT * FROM account_neighbours QUALIFY count(*) OVER (PARTITION BY dst) <= 1000)
)
SELECT a.src AS acct_a, b.src AS acct_b, count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
FROM sets AS a JOIN sets AS b ON a.dst = b.dst AND a.src < b.src
GROUP BY acct_a, acct_b, a.size, b.size
HAVING shared >= 3 AND jaccard >= 0.5
