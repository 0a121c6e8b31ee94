-- Account versions paired with chart rows of their five-digit prefix.
SELECT a.account_rk, a.data_actual_date, l.ledger_account, l.start_date, l.chapter, l.characteristic
FROM md_account_d a JOIN md_ledger_account_s l ON CAST(LEFT(a.account_number, 5) AS INTEGER) = l.ledger_account
