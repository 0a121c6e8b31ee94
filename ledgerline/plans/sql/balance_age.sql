-- Every inflow keeps what is not used up by the balance's later inflows.
WITH balances AS (
    SELECT on_date, account_rk, balance_out FROM ({opening_sql})
    UNION ALL
    SELECT on_date, account_rk, balance_out FROM ({balance_sql})
),
inflows AS (
    SELECT b.on_date, b.account_rk, COALESCE(b.balance_out, 0) - COALESCE(p.balance_out, 0) AS inflow
    FROM balances b LEFT JOIN balances p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
    WHERE COALESCE(b.balance_out, 0) > COALESCE(p.balance_out, 0)
),
ends AS (
    SELECT * FROM balances WHERE on_date >= DATE '{start}' AND on_date = last_day(on_date) AND balance_out > 0
),
later AS (
    SELECT e.on_date, e.account_rk, e.balance_out, i.on_date AS since, i.inflow,
           SUM(i.inflow) OVER (PARTITION BY e.account_rk, e.on_date ORDER BY i.on_date DESC) - i.inflow AS newer
    FROM ends e JOIN inflows i ON i.account_rk = e.account_rk AND i.on_date <= e.on_date
)
SELECT on_date, account_rk, balance_out, MIN(since) AS oldest_inflow,
       CAST(SUM(LEAST(inflow, balance_out - newer) * (on_date - since)) AS DOUBLE) / CAST(balance_out AS DOUBLE) AS average_age
FROM later WHERE newer < balance_out
GROUP BY on_date, account_rk, balance_out
