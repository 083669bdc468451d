-- Each model's score for each account, next to the account's label.
SELECT *, model_id = max(model_id) OVER () AS is_newest
FROM score_accounts JOIN label_accounts USING (acct_id)
