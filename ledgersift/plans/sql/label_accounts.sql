-- Every account with its label and the day of its first alert.
SELECT acct_id, (count(load_day) > 0)::INT AS alert_flag, min(event_date) AS alert_day
FROM (SELECT DISTINCT acct_id FROM account_legs) LEFT JOIN clean_alerts USING (acct_id)
GROUP BY acct_id
