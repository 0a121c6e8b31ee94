-- Distinct account and currency pairs per snapshot day.
SELECT DISTINCT on_date, account_rk, currency_rk FROM ft_balance_f
