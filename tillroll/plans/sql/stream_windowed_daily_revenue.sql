WITH d AS (
    SELECT DISTINCT *, loaded_at < CAST(orderdate + INTERVAL 3 DAY AS TIMESTAMPTZ) AS accepted FROM order_lines
),
acc AS (
    SELECT * FROM d WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
lines AS (
    SELECT orderdate, count(*) AS lines,
        CAST(sum(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2)) AS DOUBLE) AS revenue
    FROM acc GROUP BY orderdate
),
dropped AS (
    SELECT orderdate, count(*) AS dropped_rows FROM d WHERE NOT accepted GROUP BY orderdate
),
days AS (SELECT DISTINCT orderdate FROM d)
SELECT days.orderdate, coalesce(lines.lines, 0) AS lines, lines.revenue,
    coalesce(dropped.dropped_rows, 0) AS dropped_rows
FROM days LEFT JOIN lines ON lines.orderdate = days.orderdate
          LEFT JOIN dropped ON dropped.orderdate = days.orderdate
