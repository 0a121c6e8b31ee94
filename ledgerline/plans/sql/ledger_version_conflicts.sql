-- Ledger accounts with several chart rows and the accounts they would count twice.
WITH v AS (SELECT ledger_account, COUNT(*) AS versions FROM md_ledger_account_s GROUP BY ledger_account HAVING COUNT(*) > 1)
SELECT v.ledger_account, v.versions,
       (SELECT COUNT(DISTINCT account_rk) FROM md_account_d a
         WHERE CAST(LEFT(a.account_number, 5) AS INTEGER) = v.ledger_account) AS accounts
FROM v
