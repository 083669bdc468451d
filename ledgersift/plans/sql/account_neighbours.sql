-- Every two accounts with a transfer between them, in both orders.
SELECT src, dst FROM account_links UNION SELECT dst, src FROM account_links
