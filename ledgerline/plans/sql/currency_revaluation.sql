WITH computed AS (SELECT on_date, account_rk, balance_out FROM ({balance_sql})),
balances AS (SELECT * FROM computed UNION ALL SELECT on_date, account_rk, balance_out FROM ({opening_sql})),
covered AS (SELECT on_date, currency_rk, rate FROM ({rates_sql}) WHERE covered),
days AS (SELECT CAST(d AS DATE) AS on_date FROM generate_series(TIMESTAMP '{start}' - INTERVAL 1 DAY, TIMESTAMP '{end}', INTERVAL 1 DAY) t(d)),
accounts AS (
    SELECT a.account_rk, a.currency_rk
    FROM (SELECT account_rk, MAX(on_date) AS day FROM computed GROUP BY account_rk) l
    JOIN md_account_d a ON a.account_rk = l.account_rk AND l.day BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE a.currency_rk IN (SELECT currency_rk FROM md_exchange_rate_d)
),
rates AS (
    SELECT d.on_date, c.currency_rk, COALESCE(r.rate, CAST(1 AS DECIMAL(14,8))) AS rate
    FROM days d CROSS JOIN (SELECT DISTINCT currency_rk FROM md_exchange_rate_d) c
    ASOF LEFT JOIN covered r ON r.currency_rk = c.currency_rk AND r.on_date <= d.on_date
),
grid AS (
    SELECT d.on_date, a.account_rk, a.currency_rk, r.rate, CAST(COALESCE(b.balance_out, 0) AS DECIMAL(23,8)) AS held
    FROM days d CROSS JOIN accounts a JOIN rates r ON r.on_date = d.on_date AND r.currency_rk = a.currency_rk
    LEFT JOIN balances b ON b.account_rk = a.account_rk AND b.on_date = d.on_date
),
valued AS (
    SELECT *, CAST(held * rate AS DECIMAL(23,8)) AS held_rub,
           CAST(CAST(held - lag(held) OVER w AS DECIMAL(23,8)) * rate AS DECIMAL(23,8)) AS moved_rub,
           lag(CAST(held * rate AS DECIMAL(23,8))) OVER w AS before_rub
    FROM grid WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)
),
months AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk, currency_rk,
           arg_min(before_rub, on_date) AS opening, SUM(moved_rub) AS movement, arg_max(held_rub, on_date) AS closing
    FROM valued WHERE on_date >= DATE '{start}' GROUP BY ALL
)
SELECT month, account_rk, currency_rk, opening AS opening_rub, CAST(movement AS DECIMAL(23,8)) AS movement_rub,
       CAST(closing - opening - movement AS DECIMAL(23,8)) AS revaluation_rub, closing AS closing_rub
FROM months
