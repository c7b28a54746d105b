WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
)
SELECT s.statefull AS state, p.categoryname, CAST(sum(quantity) AS BIGINT) AS total_items,
    CAST(sum(CAST(netprice AS DECIMAL(18,6))) AS DOUBLE) AS total_revenue
FROM cur JOIN shoppers s ON s.customerkey = cur.customerkey
         JOIN products p ON p.productkey = cur.productkey
WHERE s.statefull IN ('California', 'Texas', 'Florida', 'New York')
GROUP BY s.statefull, p.categoryname
