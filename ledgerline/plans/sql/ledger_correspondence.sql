WITH legs AS MATERIALIZED ({legs_sql}),
placed AS (
    SELECT l.*, (
        SELECT MAX_BY(LEFT(a.account_number, 5), a.data_actual_date) FROM md_account_d a
        WHERE a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    ) AS ledger
    FROM legs l
)
SELECT CAST(date_trunc('month', d.oper_date) AS DATE) AS month, d.ledger AS debet_ledger, c.ledger AS credit_ledger,
       COUNT(*) AS postings, CAST(SUM(d.rub) AS DECIMAL(23,8)) AS debet_amount_rub, CAST(SUM(c.rub) AS DECIMAL(23,8)) AS credit_amount_rub
FROM placed d JOIN placed c ON c.id = d.id AND d.side = 'D' AND c.side = 'C'
GROUP BY ALL
