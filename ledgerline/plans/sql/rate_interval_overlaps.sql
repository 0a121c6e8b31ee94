-- Pairs of rate intervals of one currency, end excluded, sharing a day.
SELECT a.currency_rk, a.data_actual_date AS first_start, b.data_actual_date AS second_start,
       CAST(LEAST(a.data_actual_end_date, b.data_actual_end_date) - b.data_actual_date AS INTEGER) AS overlap_days
FROM md_exchange_rate_d a JOIN md_exchange_rate_d b
  ON a.currency_rk = b.currency_rk AND a.data_actual_date < b.data_actual_date
 AND b.data_actual_date < a.data_actual_end_date
 AND b.data_actual_date < b.data_actual_end_date
