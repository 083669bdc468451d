-- The newest model's scores for the roster's accounts that have a history.
SELECT acct_id, txn_count, probability, label
FROM score_accounts JOIN build_account_features USING (acct_id)
WHERE model_id = (SELECT max(model_id) FROM risk_models) AND acct_id IN (SELECT acct_id FROM clean_roster)
