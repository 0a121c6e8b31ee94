-- Credited total per day and credited account.
SELECT oper_date, credit_account_rk, CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount
FROM ft_posting_f GROUP BY oper_date, credit_account_rk
