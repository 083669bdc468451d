-- The features over all deliveries, and what the latest one did to each account.
SELECT *
FROM build_account_features
JOIN (
    SELECT
        acct_id,
        CASE (SELECT max(load_day) FROM transfers)
            WHEN min(load_day) THEN 'inserted' WHEN max(load_day) THEN 'updated' ELSE 'unchanged'
        END AS merge_action
    FROM account_legs
    GROUP BY acct_id
) USING (acct_id)
