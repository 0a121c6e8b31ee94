-- Accounts with two versions valid on one day of [start, end], and how many of
-- their versions touch the range.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) t(d)
), doubled AS (
    SELECT DISTINCT a.account_rk
    FROM md_account_d a JOIN days d ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY a.account_rk, d.on_date HAVING COUNT(*) > 1
)
SELECT a.account_rk, DATE '{start}' AS from_date, DATE '{end}' AS to_date, COUNT(*) AS versions
FROM md_account_d a JOIN doubled USING (account_rk)
WHERE a.data_actual_date <= DATE '{end}' AND a.data_actual_end_date >= DATE '{start}'
GROUP BY a.account_rk
