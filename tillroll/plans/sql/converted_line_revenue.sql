WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
)
SELECT orderkey, linenumber, currencycode, CAST((CAST(quantity AS DECIMAL(38,0)) * CAST(netprice AS DECIMAL(38,6)) * CAST(exchangerate AS DECIMAL(38,6))) AS DOUBLE) AS net_revenue
FROM cur
