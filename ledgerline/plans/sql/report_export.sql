-- The report with its 1-based position in export order.
WITH report AS ({report_sql})
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY from_date NULLS LAST, to_date NULLS LAST, ledger_account NULLS LAST,
                                   characteristic NULLS LAST, chapter NULLS LAST) AS INTEGER) AS position
FROM report
