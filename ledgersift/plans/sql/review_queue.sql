-- The riskiest hundredth of the accounts that are not alerted.
SELECT
    acct_id, row_number() OVER (ORDER BY probability DESC, acct_id) AS queue_rank, probability, label,
    txn_count, total_amt, night_txn_ratio, last_txn
FROM labelled_scores JOIN build_account_features USING (acct_id)
WHERE is_newest AND alert_flag = 0
QUALIFY queue_rank <= ceil(count(*) OVER () / 100)
