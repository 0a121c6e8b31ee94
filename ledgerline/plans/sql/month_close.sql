-- The month-close result: the report's keys and totals.
WITH report AS ({report_sql})
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       balance_in_total, turn_deb_total, turn_cre_total, balance_out_total
FROM report
