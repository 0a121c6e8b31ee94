-- EXCEPT ALL keeps copies apart and takes NULL as equal to NULL.
SELECT DATE '{booking_day}' AS oper_date, 'reversal' AS entry, oper_date AS original_date, credit_account_rk, debet_account_rk,
       CAST(-credit_amount AS DECIMAL(23,8)) AS credit_amount, CAST(-debet_amount AS DECIMAL(23,8)) AS debet_amount
FROM (
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f
    EXCEPT ALL
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ({fresh_sql})
)
UNION ALL
SELECT DATE '{booking_day}', 'new', oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
FROM (
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ({fresh_sql})
    EXCEPT ALL
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f
)
