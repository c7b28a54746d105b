WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
v AS (
    SELECT customerkey, orderkey, linenumber, orderdate, (CAST(quantity AS DECIMAL(38,0)) * CAST(netprice AS DECIMAL(38,6)) * CAST(exchangerate AS DECIMAL(38,6))) AS net FROM cur
),
w AS (
    SELECT *,
        row_number() OVER (PARTITION BY customerkey ORDER BY net DESC NULLS FIRST, orderkey, linenumber)
            AS row_rank,
        sum(net) OVER (PARTITION BY customerkey ORDER BY orderdate
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM v
)
SELECT customerkey AS customer, orderdate, CAST(net AS DOUBLE) AS net_revenue,
    CAST(row_rank AS INTEGER) AS row_rank, CAST(running AS DOUBLE) AS customer_runningtotal
FROM w ORDER BY customerkey ASC NULLS LAST, orderdate DESC, orderkey, linenumber LIMIT 10
