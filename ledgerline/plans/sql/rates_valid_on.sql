-- Rates in force on one day, end excluded.
SELECT currency_rk, reduced_cource, data_actual_date FROM md_exchange_rate_d
WHERE data_actual_date <= DATE '{day}' AND data_actual_end_date > DATE '{day}'
