-- Report period dates for each posting day taken as a run date.
SELECT DISTINCT oper_date AS run_date,
       CAST(oper_date - INTERVAL 1 MONTH AS DATE) AS from_date,
       CAST(oper_date - 1 AS DATE) AS to_date,
       CAST(CAST(oper_date - INTERVAL 1 MONTH AS DATE) - 1 AS DATE) AS open_date,
       CAST(oper_date - 1 AS DATE) AS prev_day,
       CAST(oper_date + 1 AS DATE) AS next_day
FROM ft_posting_f
