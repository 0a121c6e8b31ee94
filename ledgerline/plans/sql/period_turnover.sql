-- Converted debit and credit totals per account over [start, end].
WITH turnover AS ({turnover_sql})
SELECT account_rk, CAST(SUM(debet_amount_rub) AS DECIMAL(23,8)) AS debet_amount_rub,
       CAST(SUM(credit_amount_rub) AS DECIMAL(23,8)) AS credit_amount_rub
FROM turnover GROUP BY account_rk
