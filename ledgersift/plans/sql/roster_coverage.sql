-- How the roster's rows and keys match the accounts.
WITH accounts AS (SELECT DISTINCT acct_id AS known FROM account_legs)
SELECT
    (SELECT count(*) FROM accounts) AS feature_accounts,
    count(*) AS roster_rows,
    count(*) - count(acct_id) AS null_key_rows,
    count(known) AS matched_rows,
    count(acct_id) - count(known) AS unmatched_rows,
    count(DISTINCT acct_id) AS roster_keys,
    count(DISTINCT known) AS matched_keys,
    (SELECT count(case_match) FROM cold_start_accounts) AS case_only_keys
FROM clean_roster LEFT JOIN accounts ON known = acct_id
