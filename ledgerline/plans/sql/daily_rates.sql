-- Rate of each currency on each day of [start, end]; 1 where none applies.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) t(d)
), cur AS (SELECT DISTINCT currency_rk FROM md_exchange_rate_d)
SELECT d.on_date, c.currency_rk,
       CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(14,8)) AS rate,
       r.reduced_cource IS NOT NULL AS covered
FROM days d CROSS JOIN cur c
LEFT JOIN md_exchange_rate_d r
  ON r.currency_rk = c.currency_rk AND d.on_date >= r.data_actual_date AND d.on_date < r.data_actual_end_date
