WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT *,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS revenue,
        round(CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS cost,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity
              - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS profit,
        CASE WHEN round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) <> 0 THEN
            CAST(round(CAST(netprice AS DECIMAL(18,6)) * quantity
                       - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS DOUBLE)
            / CAST(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS DOUBLE)
        END AS ratio
    FROM cur
),
pr AS (
    SELECT p.categoryname, m.productkey, p.productname, sum(revenue) AS revenue
    FROM m JOIN products p ON p.productkey = m.productkey
    GROUP BY p.categoryname, m.productkey, p.productname
    HAVING sum(revenue) IS NOT NULL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY categoryname ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
    FROM pr
)
SELECT categoryname, productkey, productname, CAST(revenue AS DOUBLE) AS revenue, revenue_rank
FROM ranked WHERE revenue_rank <= 3
