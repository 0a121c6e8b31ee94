-- The k-th posting of one sign is cancelled by the k-th of the other.
WITH signed AS (
    SELECT *, sign(CASE WHEN COALESCE(debet_amount, 0) <> 0 THEN debet_amount ELSE credit_amount END) AS s
    FROM ({postings_sql}) WHERE COALESCE(debet_amount, 0) <> 0 OR COALESCE(credit_amount, 0) <> 0
),
ranked AS (
    SELECT *, credit_amount * s AS c, debet_amount * s AS d,
           row_number() OVER (PARTITION BY credit_account_rk, debet_account_rk, credit_amount, debet_amount ORDER BY oper_date) AS k
    FROM signed
)
SELECT LEAST(p.oper_date, n.oper_date) AS original_date, GREATEST(p.oper_date, n.oper_date) AS reversal_date,
       p.credit_account_rk, p.debet_account_rk,
       CASE WHEN p.oper_date <= n.oper_date THEN p.credit_amount ELSE n.credit_amount END AS credit_amount,
       CASE WHEN p.oper_date <= n.oper_date THEN p.debet_amount ELSE n.debet_amount END AS debet_amount
FROM ranked p JOIN ranked n
  ON p.credit_account_rk = n.credit_account_rk AND p.debet_account_rk = n.debet_account_rk AND p.k = n.k
 AND p.c IS NOT DISTINCT FROM n.c AND p.d IS NOT DISTINCT FROM n.d
WHERE p.s = 1 AND n.s = -1
