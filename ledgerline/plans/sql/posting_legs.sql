-- Each posting as a debit leg and a credit leg.
SELECT oper_date, debet_account_rk AS account_rk, 'D' AS side, debet_amount AS amount FROM ft_posting_f
UNION ALL
SELECT oper_date, credit_account_rk, 'C', credit_amount FROM ft_posting_f
