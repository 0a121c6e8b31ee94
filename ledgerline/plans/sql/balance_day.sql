-- Closing balance on one day of every account version valid that day, from the
-- previous day's stored balances and the day's turnover.
WITH prior AS ({prior_sql}),
turn AS ({turnover_sql}),
rated AS (
    SELECT a.account_rk, a.char_type, p.balance_out AS prior, t.debet_amount, t.credit_amount, r.reduced_cource
    FROM md_account_d a
    LEFT JOIN prior p ON p.account_rk = a.account_rk AND p.on_date = DATE '{day}' - 1
    LEFT JOIN turn t ON t.account_rk = a.account_rk
    LEFT JOIN ft_balance_f b ON b.account_rk = a.account_rk AND b.on_date = DATE '{day}'
    LEFT JOIN md_exchange_rate_d r ON r.currency_rk = b.currency_rk
         AND DATE '{day}' >= r.data_actual_date AND DATE '{day}' < r.data_actual_end_date
    WHERE DATE '{day}' BETWEEN a.data_actual_date AND a.data_actual_end_date
), bal AS (
    SELECT account_rk, reduced_cource,
           CASE char_type
               WHEN 'А' THEN COALESCE(prior, 0) + COALESCE(debet_amount, 0) - COALESCE(credit_amount, 0)
               WHEN 'П' THEN COALESCE(prior, 0) - COALESCE(debet_amount, 0) + COALESCE(credit_amount, 0)
           END AS b
    FROM rated
)
SELECT DATE '{day}' AS on_date, account_rk, CAST(b AS DECIMAL(23,8)) AS balance_out,
       CAST(CAST(b AS DECIMAL(23,8)) * COALESCE(reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
FROM bal
