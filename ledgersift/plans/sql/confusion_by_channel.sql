-- The newest model's confusion matrix by main channel.
SELECT
    main_channel,
    count(*) FILTER (alert_flag = 0 AND label = 0) AS tn,
    count(*) FILTER (alert_flag = 0 AND label = 1) AS fp,
    count(*) FILTER (alert_flag = 1 AND label = 0) AS fn,
    count(*) FILTER (alert_flag = 1 AND label = 1) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
FROM labelled_scores
JOIN (
    SELECT acct_id, first(channel_type ORDER BY legs DESC, channel_type) AS main_channel
    FROM (SELECT acct_id, channel_type, count(*) AS legs FROM account_legs GROUP BY ALL)
    GROUP BY acct_id
) USING (acct_id)
WHERE is_newest
GROUP BY main_channel
