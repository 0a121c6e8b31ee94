-- Snapshots whose currency is NULL or differs from the valid account version's.
SELECT b.on_date, b.account_rk, b.currency_rk AS snapshot_currency_rk, a.currency_rk AS account_currency_rk
FROM ft_balance_f b JOIN md_account_d a
  ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE b.currency_rk IS NULL OR b.currency_rk <> a.currency_rk
