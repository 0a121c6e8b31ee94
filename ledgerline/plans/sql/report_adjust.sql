-- The report with 1000 added to the rouble opening balance of its first row in export order.
WITH report AS ({report_sql}),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY from_date NULLS LAST, to_date NULLS LAST, ledger_account NULLS LAST,
                                 characteristic NULLS LAST, chapter NULLS LAST) AS position
    FROM report
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       CAST(CASE WHEN position = 1 THEN balance_in_rub + 1000 ELSE balance_in_rub END AS DECIMAL(23,8)) AS balance_in_rub,
       balance_in_val, balance_in_total, turn_deb_rub, turn_deb_val, turn_deb_total,
       turn_cre_rub, turn_cre_val, turn_cre_total, balance_out_rub, balance_out_val, balance_out_total
FROM ranked
