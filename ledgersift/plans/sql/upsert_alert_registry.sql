-- One row per reported account.
SELECT
    acct_id, min(event_date) AS first_event_date, max(event_date) AS last_event_date,
    count(DISTINCT event_date) AS report_days, min(load_day) AS first_load_day, max(load_day) AS last_load_day
FROM clean_alerts
WHERE acct_id IS NOT NULL
GROUP BY acct_id
