WITH legs AS MATERIALIZED ({legs_sql}),
uneven AS (SELECT id FROM legs GROUP BY id HAVING MIN(rub) <> MAX(rub))
SELECT oper_date, currency_rk,
       CAST(SUM(CASE WHEN side = 'D' THEN rub ELSE 0 END) AS DECIMAL(23,8)) AS debet_rub,
       CAST(SUM(CASE WHEN side = 'C' THEN rub ELSE 0 END) AS DECIMAL(23,8)) AS credit_rub,
       CAST(SUM(CASE WHEN side = 'D' THEN rub ELSE -rub END) AS DECIMAL(23,8)) AS difference,
       COUNT(DISTINCT u.id) AS unbalanced_postings
FROM legs LEFT JOIN uneven u USING (id)
GROUP BY oper_date, currency_rk
