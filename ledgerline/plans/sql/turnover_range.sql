-- Daily turnover per account for every day of [start, end], raw and converted at
-- the day's rate of the currency in the account's snapshot of that day.
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount AS credit, CAST(NULL AS DECIMAL(23,8)) AS debet
    FROM ft_posting_f WHERE oper_date BETWEEN DATE '{start}' AND DATE '{end}'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount
    FROM ft_posting_f WHERE oper_date BETWEEN DATE '{start}' AND DATE '{end}'
), sums AS (
    SELECT on_date, account_rk,
           CAST(SUM(credit) AS DECIMAL(23,8)) AS credit_amount,
           CAST(SUM(debet) AS DECIMAL(23,8)) AS debet_amount
    FROM legs GROUP BY on_date, account_rk
), rated AS (
    SELECT s.*, r.reduced_cource
    FROM sums s
    LEFT JOIN ft_balance_f b ON b.on_date = s.on_date AND b.account_rk = s.account_rk
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = b.currency_rk
     AND s.on_date >= r.data_actual_date AND s.on_date < r.data_actual_end_date
)
SELECT on_date, account_rk,
       credit_amount,
       CAST(COALESCE(credit_amount, 0) * COALESCE(reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
       debet_amount,
       CAST(COALESCE(debet_amount, 0) * COALESCE(reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
FROM rated
