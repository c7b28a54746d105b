WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
v AS (
    SELECT customerkey, orderkey, linenumber, (CAST(quantity AS DECIMAL(38,0)) * CAST(netprice AS DECIMAL(38,6)) * CAST(exchangerate AS DECIMAL(38,6))) AS net,
        avg((CAST(quantity AS DECIMAL(38,0)) * CAST(netprice AS DECIMAL(38,6)) * CAST(exchangerate AS DECIMAL(38,6)))) OVER (PARTITION BY customerkey) AS avg_net
    FROM cur
)
SELECT customerkey, orderkey, linenumber, CAST(net AS DOUBLE) AS net_revenue,
    CAST(avg_net AS DOUBLE) AS avg_revenue_per_unit
FROM v ORDER BY customerkey ASC NULLS LAST, orderkey, linenumber LIMIT 10
