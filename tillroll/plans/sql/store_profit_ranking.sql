WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
u AS (
    SELECT *, CAST(netprice AS DECIMAL(18,6)) AS price,
           CAST(netprice AS DECIMAL(18,6)) - CAST(unitcost AS DECIMAL(18,6)) AS margin
    FROM cur
),
ss AS (
    SELECT storekey, sum(price) AS price, sum(margin) AS margin, sum(quantity) AS units
    FROM u GROUP BY storekey
)
SELECT st.storekey, st.countryname, st.state, CAST(round(ss.margin, 2) AS DOUBLE) AS store_sales_profit
FROM stores st JOIN ss ON ss.storekey = st.storekey
WHERE ss.margin IS NOT NULL
