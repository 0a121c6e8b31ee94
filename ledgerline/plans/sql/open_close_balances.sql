-- Opening and closing converted balance per account version valid on the first day.
WITH opening AS ({opening_sql}), closing AS ({balance_sql})
SELECT a.account_rk, a.data_actual_date, o.balance_out_rub AS balance_in, c.balance_out_rub AS balance_out
FROM md_account_d a
LEFT JOIN opening o ON o.account_rk = a.account_rk
LEFT JOIN closing c ON c.account_rk = a.account_rk AND c.on_date = DATE '{to_date}'
WHERE DATE '{from_date}' BETWEEN a.data_actual_date AND a.data_actual_end_date
