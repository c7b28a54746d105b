WITH d AS (
    SELECT orderkey, linenumber, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY orderkey, linenumber
),
a AS (
    SELECT orderkey, linenumber, count(*) AS rows, min(loaded_at) AS first_loaded_at,
        max(loaded_at) AS last_loaded_at
    FROM order_lines GROUP BY orderkey, linenumber HAVING count(*) > 1
)
SELECT a.orderkey, a.linenumber, d.n AS versions, a.rows - d.n AS repeats, a.first_loaded_at, a.last_loaded_at
FROM a JOIN d ON d.orderkey = a.orderkey AND d.linenumber = a.linenumber
