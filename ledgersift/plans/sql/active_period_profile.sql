-- Shares of the parts of the day, the busiest hour, and active hours and dates.
SELECT
    acct_id,
    count(*) FILTER (txn_hour BETWEEN 6 AND 11) / count(*) AS morning_ratio,
    count(*) FILTER (txn_hour BETWEEN 12 AND 17) / count(*) AS afternoon_ratio,
    count(*) FILTER (txn_hour BETWEEN 18 AND 21) / count(*) AS evening_ratio,
    avg(is_night) AS night_ratio,
    count(*) FILTER (txn_hour IS NULL) / count(*) AS no_hour_ratio,
    first(txn_hour ORDER BY hour_legs DESC, txn_hour) AS peak_hour,
    count(DISTINCT txn_hour) AS active_hours,
    count(DISTINCT txn_date) AS active_dates
FROM (SELECT *, count(txn_hour) OVER (PARTITION BY acct_id, txn_hour) AS hour_legs FROM account_legs)
GROUP BY acct_id
