WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT productkey, orderdate, round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS revenue
    FROM cur
),
c AS (
    SELECT CAST(year(m.orderdate) AS INTEGER) AS year, CAST(month(m.orderdate) AS INTEGER) AS monthnumber,
        p.categoryname, count(*) AS total_items, sum(m.revenue) AS revenue
    FROM m JOIN products p ON p.productkey = m.productkey
    GROUP BY ALL
)
SELECT year, monthnumber, categoryname, total_items, CAST(revenue AS DOUBLE) AS total_revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY year, monthnumber) <> 0
        THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, monthnumber) AS DOUBLE)
    END AS revenue_share
FROM c
