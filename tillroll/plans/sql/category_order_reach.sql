WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
y AS (
    SELECT CAST(year(orderdate) AS INTEGER) AS order_year, count(DISTINCT orderkey) AS year_orders
    FROM cur GROUP BY 1
),
c AS (
    SELECT CAST(year(cur.orderdate) AS INTEGER) AS order_year, p.categoryname,
        count(DISTINCT cur.orderkey) AS orders, count(*) AS lines
    FROM cur JOIN products p ON p.productkey = cur.productkey
    GROUP BY 1, 2
)
SELECT c.order_year, c.categoryname, c.orders, y.year_orders,
    CAST(c.orders AS DOUBLE) / y.year_orders AS order_share,
    CAST(c.lines AS DOUBLE) / c.orders AS lines_per_order
FROM c JOIN y ON y.order_year = c.order_year
