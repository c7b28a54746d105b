WITH versions AS (
    SELECT DISTINCT ON (orderkey, linenumber, loaded_at) orderkey, linenumber, loaded_at,
        CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
        CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
        coalesce(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2), 0) AS revenue
    FROM order_lines
),
spans AS (
    SELECT *, lead(loaded_at) OVER line AS replaced_at, lag(order_month) OVER line AS prior_month
    FROM versions WINDOW line AS (PARTITION BY orderkey, linenumber ORDER BY loaded_at)
),
touched AS (
    SELECT order_month, load_month FROM spans UNION
    SELECT prior_month, load_month FROM spans WHERE prior_month IS NOT NULL
),
known AS (
    SELECT t.order_month, t.load_month, count(s.orderkey) AS lines_known, coalesce(sum(s.revenue), 0) AS revenue
    FROM touched t LEFT JOIN spans s ON s.order_month = t.order_month
        AND s.loaded_at < t.load_month + INTERVAL 1 MONTH
        AND (s.replaced_at IS NULL OR s.replaced_at >= t.load_month + INTERVAL 1 MONTH)
    GROUP BY ALL
)
SELECT order_month, load_month, lines_known, CAST(revenue AS DOUBLE) AS revenue_known,
    CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month ORDER BY load_month), 0) AS DOUBLE) AS revenue_change
FROM known
