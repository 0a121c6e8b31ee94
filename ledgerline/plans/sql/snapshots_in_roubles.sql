-- Every snapshot converted at the rate in force on its own day (1 when none).
SELECT b.on_date, b.account_rk, b.currency_rk, b.balance_out,
       CAST(b.balance_out * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
FROM ft_balance_f b
LEFT JOIN md_exchange_rate_d r
  ON r.currency_rk = b.currency_rk
 AND b.on_date >= r.data_actual_date AND b.on_date < r.data_actual_end_date
