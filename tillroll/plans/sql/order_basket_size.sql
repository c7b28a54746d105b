WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT customerkey, orderkey, quantity, CAST(year(orderdate) AS INTEGER) AS order_year,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS revenue
    FROM cur
),
buyer_orders AS (
    SELECT DISTINCT customerkey, order_year, orderkey FROM m
),
o AS (
    SELECT s.countryfull, b.order_year, count(*) AS orders
    FROM buyer_orders b JOIN shoppers s ON s.customerkey = b.customerkey
    GROUP BY ALL
),
l AS (
    SELECT s.countryfull, m.order_year, count(*) AS lines, sum(m.quantity) AS units, sum(m.revenue) AS revenue
    FROM m JOIN shoppers s ON s.customerkey = m.customerkey
    GROUP BY ALL
)
SELECT l.countryfull, l.order_year, o.orders, l.lines, CAST(l.units AS BIGINT) AS units,
    CAST(l.revenue AS DOUBLE) AS revenue,
    CAST(l.lines AS DOUBLE) / o.orders AS lines_per_order,
    CAST(l.units AS DOUBLE) / o.orders AS units_per_order,
    CAST(l.revenue AS DOUBLE) / o.orders AS revenue_per_order
FROM l JOIN o ON o.countryfull IS NOT DISTINCT FROM l.countryfull AND o.order_year = l.order_year
