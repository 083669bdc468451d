-- Alerts with their cleaned key.
SELECT *, nullif(regexp_replace(acct, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS acct_id
FROM alerts
