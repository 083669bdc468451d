-- Each feature's distribution per class.
SELECT
    feature, alert_flag, count(*) AS accounts, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM feature_numbers JOIN label_accounts USING (acct_id)
WHERE NOT is_time
GROUP BY feature, alert_flag
