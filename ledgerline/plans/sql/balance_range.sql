-- Daily balances over [start, end], carried one day at a time by a recursive query
-- from the converted snapshots of the day before start. Each step keeps one state
-- row per account: the balance, or NULL when the account had no row that day.
-- Accounts with two versions valid on one day of the range are left out.
WITH RECURSIVE
days AS (
    SELECT CAST(d AS DATE) AS on_date
    FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) t(d)
),
grid AS (
    SELECT d.on_date, a.account_rk, a.char_type
    FROM md_account_d a JOIN days d ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
),
bad AS (
    SELECT DISTINCT account_rk FROM grid GROUP BY account_rk, on_date HAVING COUNT(*) > 1
),
valid AS (
    SELECT * FROM grid WHERE account_rk NOT IN (SELECT account_rk FROM bad)
),
turn AS (
    SELECT on_date, account_rk, SUM(credit) AS credit, SUM(debet) AS debet FROM (
        SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS credit, NULL AS debet
        FROM ft_posting_f WHERE oper_date BETWEEN DATE '{start}' AND DATE '{end}'
        UNION ALL
        SELECT oper_date, debet_account_rk, NULL, debet_amount
        FROM ft_posting_f WHERE oper_date BETWEEN DATE '{start}' AND DATE '{end}'
    ) GROUP BY on_date, account_rk
),
accounts AS (
    SELECT DISTINCT account_rk FROM valid
    UNION
    SELECT account_rk FROM ft_balance_f WHERE on_date = DATE '{start}' - 1
),
state(on_date, account_rk, present, bal) AS (
    SELECT DATE '{start}' - 1, a.account_rk, s.account_rk IS NOT NULL, s.balance_out
    FROM accounts a LEFT JOIN ft_balance_f s ON s.account_rk = a.account_rk AND s.on_date = DATE '{start}' - 1
    UNION ALL
    SELECT CAST(p.on_date + 1 AS DATE), p.account_rk, v.account_rk IS NOT NULL,
           CASE WHEN v.account_rk IS NULL THEN NULL
                WHEN v.char_type = 'А' THEN COALESCE(CASE WHEN p.present THEN p.bal END, 0) + COALESCE(t.debet, 0) - COALESCE(t.credit, 0)
                WHEN v.char_type = 'П' THEN COALESCE(CASE WHEN p.present THEN p.bal END, 0) - COALESCE(t.debet, 0) + COALESCE(t.credit, 0)
           END
    FROM state p
    LEFT JOIN valid v ON v.account_rk = p.account_rk AND v.on_date = p.on_date + 1
    LEFT JOIN turn t ON t.account_rk = p.account_rk AND t.on_date = p.on_date + 1
    WHERE p.on_date < DATE '{end}'
)
SELECT s.on_date, s.account_rk,
       CAST(s.bal AS DECIMAL(23,8)) AS balance_out,
       CAST(CAST(s.bal AS DECIMAL(23,8)) * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
FROM state s
LEFT JOIN ft_balance_f b ON b.on_date = s.on_date AND b.account_rk = s.account_rk
LEFT JOIN md_exchange_rate_d r
  ON r.currency_rk = b.currency_rk AND s.on_date >= r.data_actual_date AND s.on_date < r.data_actual_end_date
WHERE s.present AND s.on_date BETWEEN DATE '{start}' AND DATE '{end}'
