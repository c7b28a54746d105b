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
)
SELECT customerkey, count(DISTINCT orderkey) AS orders, count(*) AS lines,
    CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) AS revenue,
    CAST(sum(profit) AS DOUBLE) AS profit, min(orderdate) AS first_order, max(orderdate) AS last_order
FROM m WHERE customerkey IS NOT NULL GROUP BY customerkey
