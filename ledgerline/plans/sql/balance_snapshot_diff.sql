-- Computed balances against the snapshots supplied for the same days.
WITH balances AS ({balance_sql})
SELECT s.on_date, s.account_rk, b.balance_out AS computed, s.balance_out AS supplied,
       CAST(s.balance_out - b.balance_out AS DECIMAL(23,8)) AS difference
FROM ft_balance_f s JOIN balances b ON b.account_rk = s.account_rk AND b.on_date = s.on_date
WHERE s.on_date BETWEEN DATE '{start}' AND DATE '{end}'
