-- Pairs of versions of one account whose closed validity intervals share days.
SELECT a.account_rk, a.data_actual_date AS first_start, b.data_actual_date AS second_start,
       CAST(LEAST(a.data_actual_end_date, b.data_actual_end_date) - b.data_actual_date + 1 AS INTEGER) AS overlap_days
FROM md_account_d a JOIN md_account_d b
  ON a.account_rk = b.account_rk AND a.data_actual_date < b.data_actual_date
 AND b.data_actual_date <= a.data_actual_end_date
 AND b.data_actual_date <= b.data_actual_end_date
