WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
u AS (
    SELECT *, CAST(netprice AS DECIMAL(18,6)) AS price,
           CAST(netprice AS DECIMAL(18,6)) - CAST(unitcost AS DECIMAL(18,6)) AS margin
    FROM cur
),
meas AS (
    SELECT st.geoareakey, count(DISTINCT u.customerkey) AS total_customers,
        round(sum(u.margin), 2) AS profit
    FROM u JOIN stores st ON st.storekey = u.storekey
    GROUP BY st.geoareakey
),
areas AS (
    SELECT DISTINCT geoareakey, countryname, state FROM stores
    WHERE closedate IS NULL AND countryname <> 'Online'
)
SELECT a.geoareakey, a.countryname, a.state, m.total_customers,
    CAST(m.profit AS DOUBLE) AS store_sales_profit
FROM areas a LEFT JOIN meas m ON m.geoareakey = a.geoareakey
