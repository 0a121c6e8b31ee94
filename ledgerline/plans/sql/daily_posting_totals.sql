-- Per day: postings, raw debit and credit totals, and NULL amount fields.
SELECT oper_date, COUNT(*) AS postings,
       CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_total,
       CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_total,
       COUNT(*) FILTER (WHERE debet_amount IS NULL) + COUNT(*) FILTER (WHERE credit_amount IS NULL) AS null_amounts
FROM ft_posting_f GROUP BY oper_date
