-- Rouble accounts are exactly those coded '643'.
SELECT account_rk, data_actual_date, currency_code, COALESCE(currency_code = '643', FALSE) AS is_rouble
FROM md_account_d
