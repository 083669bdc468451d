-- Requested accounts without a history.
WITH accounts AS (SELECT DISTINCT acct_id AS known FROM account_legs)
SELECT
    acct_id,
    count(*) AS roster_rows,
    (SELECT min(known) FROM accounts WHERE lower(known) = lower(acct_id)) AS case_match
FROM clean_roster
WHERE acct_id IS NOT NULL AND acct_id NOT IN (SELECT known FROM accounts)
GROUP BY acct_id
