-- Whole units of the eighth place, so that the one rounding is exact.
WITH sums AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk, COUNT(balance_out) AS days,
           CAST(SUM(balance_out) * 100000000 AS HUGEINT) AS own,
           CAST(SUM(CASE WHEN balance_out IS NOT NULL THEN balance_out_rub END) * 100000000 AS HUGEINT) AS rub
    FROM ({balance_sql}) GROUP BY ALL
)
SELECT month, account_rk, days,
       CAST(CAST(CASE WHEN days > 0 THEN sign(own) * ((2 * abs(own) + days) // (2 * days)) END AS DECIMAL(30,0)) * 0.00000001 AS DECIMAL(23,8)) AS average_balance,
       CAST(CAST(CASE WHEN days > 0 THEN sign(rub) * ((2 * abs(rub) + days) // (2 * days)) END AS DECIMAL(30,0)) * 0.00000001 AS DECIMAL(23,8)) AS average_balance_rub
FROM sums
