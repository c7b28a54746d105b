WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
u AS (
    SELECT *, CAST(netprice AS DECIMAL(18,6)) AS price,
           CAST(netprice AS DECIMAL(18,6)) - CAST(unitcost AS DECIMAL(18,6)) AS margin
    FROM cur
)
SELECT u.storekey, CAST(date_trunc('month', u.orderdate) AS DATE) AS month, s.countryname,
    count(*) AS lines, CAST(round(sum(price), 2) AS DOUBLE) AS revenue,
    CAST(round(sum(margin), 2) AS DOUBLE) AS profit, CAST(sum(quantity) AS BIGINT) AS units
FROM u JOIN stores s ON s.storekey = u.storekey
GROUP BY u.storekey, 2, s.countryname
