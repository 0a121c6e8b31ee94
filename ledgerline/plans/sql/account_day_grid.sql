-- One row per account version and day of [start, end] on which it is valid.
SELECT CAST(d.d AS DATE) AS on_date, a.account_rk, a.char_type, a.currency_code
FROM md_account_d a
JOIN generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) d(d)
  ON CAST(d.d AS DATE) BETWEEN a.data_actual_date AND a.data_actual_end_date
