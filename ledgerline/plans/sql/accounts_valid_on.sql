-- Account versions in force on one day, both ends included.
SELECT * FROM md_account_d WHERE DATE '{day}' BETWEEN data_actual_date AND data_actual_end_date
