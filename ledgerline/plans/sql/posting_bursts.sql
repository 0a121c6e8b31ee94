WITH legs AS (
    SELECT oper_date, debet_account_rk AS account_rk, debet_amount AS debet, NULL AS credit FROM ft_posting_f
    UNION ALL
    SELECT oper_date, credit_account_rk, NULL, credit_amount FROM ft_posting_f
),
marked AS (
    SELECT *, lag(oper_date) OVER (PARTITION BY account_rk ORDER BY oper_date) AS before FROM legs
),
numbered AS (
    SELECT *, COUNT(*) FILTER (before IS NULL OR oper_date - before > {gap})
        OVER (PARTITION BY account_rk ORDER BY oper_date ROWS UNBOUNDED PRECEDING) AS burst
    FROM marked
),
bursts AS (
    SELECT account_rk, burst, MIN(oper_date) AS first_day, MAX(oper_date) AS last_day, COUNT(*) AS legs,
           CAST(SUM(debet) AS DECIMAL(23,8)) AS debet_amount, CAST(SUM(credit) AS DECIMAL(23,8)) AS credit_amount
    FROM numbered GROUP BY account_rk, burst
)
SELECT account_rk, first_day, last_day, legs, debet_amount, credit_amount,
       CAST(first_day - lag(last_day) OVER (PARTITION BY account_rk ORDER BY first_day) AS INT) AS quiet_days
FROM bursts
