-- Per report row: parts sum to totals, and rouble balances roll forward (NULL read as 0).
WITH report AS ({report_sql})
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       (COALESCE(balance_in_rub, 0) + COALESCE(balance_in_val, 0) = COALESCE(balance_in_total, 0)
        AND COALESCE(turn_deb_rub, 0) + COALESCE(turn_deb_val, 0) = COALESCE(turn_deb_total, 0)
        AND COALESCE(turn_cre_rub, 0) + COALESCE(turn_cre_val, 0) = COALESCE(turn_cre_total, 0)
        AND COALESCE(balance_out_rub, 0) + COALESCE(balance_out_val, 0) = COALESCE(balance_out_total, 0)) AS parts_ok,
       CASE characteristic
           WHEN 'А' THEN COALESCE(balance_in_rub, 0) + COALESCE(turn_deb_rub, 0) - COALESCE(turn_cre_rub, 0) = COALESCE(balance_out_rub, 0)
           WHEN 'П' THEN COALESCE(balance_in_rub, 0) - COALESCE(turn_deb_rub, 0) + COALESCE(turn_cre_rub, 0) = COALESCE(balance_out_rub, 0)
       END AS rub_roll_ok
FROM report
