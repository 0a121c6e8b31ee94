-- Account versions whose number prefix has no chart row.
SELECT account_rk, data_actual_date, LEFT(account_number, 5) AS prefix
FROM md_account_d a
WHERE NOT regexp_full_match(LEFT(account_number, 5), '[0-9]{{5}}')
   OR NOT EXISTS (SELECT 1 FROM md_ledger_account_s l WHERE l.ledger_account = TRY_CAST(LEFT(a.account_number, 5) AS INTEGER))
