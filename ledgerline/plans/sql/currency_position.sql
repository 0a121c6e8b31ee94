WITH sums AS (
    SELECT b.on_date, a.currency_rk,
           CAST(COALESCE(SUM(b.balance_out) FILTER (a.char_type = 'А'), 0) AS DECIMAL(23,8)) AS assets,
           CAST(COALESCE(SUM(b.balance_out) FILTER (a.char_type = 'П'), 0) AS DECIMAL(23,8)) AS liabilities
    FROM ({balance_sql}) b
    JOIN md_account_d a ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY b.on_date, a.currency_rk
)
SELECT s.on_date, s.currency_rk, assets, liabilities, CAST(assets - liabilities AS DECIMAL(23,8)) AS position,
       CAST(CAST(assets - liabilities AS DECIMAL(23,8)) * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS position_rub
FROM sums s
LEFT JOIN md_exchange_rate_d r
  ON r.currency_rk = s.currency_rk AND s.on_date >= r.data_actual_date AND s.on_date < r.data_actual_end_date
