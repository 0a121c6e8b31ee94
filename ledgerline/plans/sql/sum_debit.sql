-- Debited total per day and debited account.
SELECT oper_date, debet_account_rk, CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount
FROM ft_posting_f GROUP BY oper_date, debet_account_rk
