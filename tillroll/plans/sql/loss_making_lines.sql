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
SELECT orderkey, linenumber, productkey, quantity, unitprice, netprice, unitcost, exchangerate,
    CAST(revenue AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost, CAST(profit AS DOUBLE) AS profit
FROM m WHERE profit <= 0 ORDER BY orderkey, linenumber LIMIT 10
