-- Accounts posted to in the period that the report leaves out, and why.
WITH posted AS (
    SELECT credit_account_rk AS account_rk FROM ft_posting_f WHERE oper_date BETWEEN DATE '{from_date}' AND DATE '{to_date}'
    UNION
    SELECT debet_account_rk FROM ft_posting_f WHERE oper_date BETWEEN DATE '{from_date}' AND DATE '{to_date}'
), status AS (
    SELECT p.account_rk,
           EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = p.account_rk) AS known,
           EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = p.account_rk
                   AND DATE '{from_date}' BETWEEN a.data_actual_date AND a.data_actual_end_date) AS valid_first,
           EXISTS (SELECT 1 FROM md_account_d a JOIN md_ledger_account_s l
                     ON l.ledger_account = TRY_CAST(LEFT(a.account_number, 5) AS INTEGER)
                   WHERE a.account_rk = p.account_rk
                     AND DATE '{from_date}' BETWEEN a.data_actual_date AND a.data_actual_end_date) AS reported
    FROM posted p
)
SELECT account_rk,
       CASE WHEN NOT known THEN 'no_account' WHEN NOT valid_first THEN 'not_valid_on_first_day' ELSE 'no_ledger' END AS reason
FROM status WHERE NOT reported
