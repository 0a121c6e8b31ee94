-- Both legs of every posting, numbered, with their own currency and rouble value.
SELECT p.id, p.oper_date, p.side, p.account_rk, b.currency_rk,
       CAST(COALESCE(p.amount, 0) * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS rub
FROM (
    WITH numbered AS (SELECT *, ROW_NUMBER() OVER () AS id FROM ft_posting_f)
    SELECT id, oper_date, 'D' AS side, debet_account_rk AS account_rk, debet_amount AS amount FROM numbered
    UNION ALL
    SELECT id, oper_date, 'C', credit_account_rk, credit_amount FROM numbered
) p
LEFT JOIN ft_balance_f b ON b.on_date = p.oper_date AND b.account_rk = p.account_rk
LEFT JOIN md_exchange_rate_d r
  ON r.currency_rk = b.currency_rk AND p.oper_date >= r.data_actual_date AND p.oper_date < r.data_actual_end_date
