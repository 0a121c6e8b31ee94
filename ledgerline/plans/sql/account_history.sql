WITH merged AS ({merged_sql}),
following AS (SELECT *, LEAD(data_actual_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS next_start FROM merged)
SELECT data_actual_date,
       CASE WHEN data_actual_end_date >= next_start THEN CAST(next_start - 1 AS DATE) ELSE data_actual_end_date END AS data_actual_end_date,
       account_rk, account_number, char_type, currency_rk, currency_code
FROM following
