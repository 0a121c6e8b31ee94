-- Cells of the copy table that differ from the report after the round trip: only
-- the first row's rouble opening balance, raised by 1000 (none when it is NULL).
WITH report AS ({report_sql}),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY from_date NULLS LAST, to_date NULLS LAST, ledger_account NULLS LAST,
                                 characteristic NULLS LAST, chapter NULLS LAST) AS position
    FROM report
)
SELECT from_date, to_date, chapter, ledger_account, characteristic, 'balance_in_rub' AS column_name,
       balance_in_rub AS old_value, CAST(balance_in_rub + 1000 AS DECIMAL(23,8)) AS new_value
FROM ranked WHERE position = 1 AND balance_in_rub IS NOT NULL
