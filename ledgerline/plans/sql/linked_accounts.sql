WITH RECURSIVE
moved AS (
    SELECT debet_account_rk AS account_rk, credit_account_rk AS other, abs(COALESCE(debet_amount, 0)) AS amount
    FROM ft_posting_f WHERE debet_account_rk <> credit_account_rk
    UNION ALL
    SELECT credit_account_rk, debet_account_rk, abs(COALESCE(credit_amount, 0))
    FROM ft_posting_f WHERE debet_account_rk <> credit_account_rk
),
pairs AS (SELECT account_rk, other, SUM(amount) AS amount FROM moved GROUP BY ALL),
depends AS (
    SELECT account_rk, other AS depends_on_rk FROM pairs p
    WHERE 2 * amount > (SELECT SUM(amount) FROM pairs q WHERE q.account_rk = p.account_rk)
),
links AS (
    SELECT account_rk AS a, depends_on_rk AS b FROM depends UNION SELECT depends_on_rk, account_rk FROM depends
),
reached(a, b) AS (
    SELECT a, a FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT r.a AS account_rk, d.depends_on_rk, MIN(r.b) AS group_rk, COUNT(*) AS group_size
FROM reached r LEFT JOIN depends d ON d.account_rk = r.a
GROUP BY r.a, d.depends_on_rk
