-- Per account and day: opening (previous day's balance), turnover and closing.
WITH opening AS ({opening_sql}), balances AS ({balance_sql}), turnover AS ({turnover_sql}),
days AS (SELECT * FROM balances UNION ALL SELECT * FROM opening)
SELECT b.on_date, b.account_rk, p.balance_out AS opening,
       t.debet_amount AS debet, t.credit_amount AS credit,
       COALESCE(t.debet_amount_rub, CAST(0 AS DECIMAL(23,8))) AS debet_rub,
       COALESCE(t.credit_amount_rub, CAST(0 AS DECIMAL(23,8))) AS credit_rub,
       b.balance_out AS closing, b.balance_out_rub AS closing_rub
FROM balances b
LEFT JOIN days p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
LEFT JOIN turnover t ON t.account_rk = b.account_rk AND t.on_date = b.on_date
