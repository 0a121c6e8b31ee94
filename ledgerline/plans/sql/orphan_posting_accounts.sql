-- Accounts named by postings with no version in the account table.
WITH p AS (SELECT *, ROW_NUMBER() OVER () AS r FROM ft_posting_f),
named AS (
    SELECT oper_date, credit_account_rk AS account_rk, r FROM p
    UNION
    SELECT oper_date, debet_account_rk, r FROM p
)
SELECT account_rk, COUNT(*) AS postings, MIN(oper_date) AS first_day, MAX(oper_date) AS last_day
FROM named WHERE account_rk NOT IN (SELECT account_rk FROM md_account_d)
GROUP BY account_rk
