-- Keys with more than one spelling across the three inputs.
WITH uses AS (
    SELECT unnest([from_acct, to_acct]) AS acct, 'transfer' AS source FROM transfers
    UNION ALL SELECT acct, 'alert' FROM alerts
    UNION ALL SELECT acct, 'roster' FROM roster
)
SELECT
    lower(cleaned) AS folded_key,
    count(DISTINCT acct) AS spellings,
    count(DISTINCT cleaned) AS case_variants,
    count(*) FILTER (source = 'transfer') AS transfer_uses,
    count(*) FILTER (source = 'alert') AS alert_uses,
    count(*) FILTER (source = 'roster') AS roster_uses
FROM (SELECT *, regexp_replace(acct, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS cleaned FROM uses)
WHERE cleaned <> ''
GROUP BY folded_key
HAVING spellings > 1
