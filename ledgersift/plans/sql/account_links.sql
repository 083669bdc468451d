-- Directed links between different accounts, with their number of transfers.
SELECT from_acct AS src, to_acct AS dst, count(*) AS weight
FROM ingest_transfers
WHERE from_acct <> to_acct
GROUP BY src, dst
