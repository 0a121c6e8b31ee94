-- Days on which a foreign currency used by valid accounts has no usable rate.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) t(d)
), used AS (
    SELECT d.on_date, a.currency_rk, COUNT(DISTINCT a.account_rk) AS accounts
    FROM md_account_d a JOIN days d ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE a.currency_code <> '643'
    GROUP BY d.on_date, a.currency_rk
)
SELECT u.on_date, u.currency_rk, u.accounts FROM used u
WHERE NOT EXISTS (
    SELECT 1 FROM md_exchange_rate_d r
    WHERE r.currency_rk = u.currency_rk AND u.on_date >= r.data_actual_date AND u.on_date < r.data_actual_end_date
      AND r.reduced_cource IS NOT NULL
)
