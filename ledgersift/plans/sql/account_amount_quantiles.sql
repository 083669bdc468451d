-- Exact quantiles and the median absolute deviation of each account's amounts.
SELECT
    acct_id, count(*) AS txn_count, quantile_cont(amount, 0.25) AS p25_amt, median(amount) AS median_amt,
    quantile_cont(amount, 0.75) AS p75_amt, quantile_cont(amount, 0.95) AS p95_amt, mad(amount) AS mad_amt
FROM account_legs
GROUP BY acct_id
