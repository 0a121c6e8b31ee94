WITH fresh AS ({fresh_sql}),
changed AS (
    SELECT oper_date FROM (SELECT * FROM ft_posting_f EXCEPT ALL SELECT * FROM fresh)
    UNION
    SELECT oper_date FROM (SELECT * FROM fresh EXCEPT ALL SELECT * FROM ft_posting_f)
)
SELECT oper_date AS on_date,
       (SELECT COUNT(*) FROM ft_posting_f p WHERE p.oper_date = c.oper_date) AS old_rows,
       (SELECT COUNT(*) FROM fresh f WHERE f.oper_date = c.oper_date) AS new_rows,
       oper_date = (SELECT MIN(oper_date) FROM changed) AS earliest
FROM changed c
