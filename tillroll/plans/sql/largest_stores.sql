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
),
r AS (
    SELECT st.storekey, st.countryname, st.state, st.squaremeters,
        round(ss.price, 2) AS revenue, round(ss.margin, 2) AS profit, ss.units
    FROM stores st LEFT JOIN ss ON ss.storekey = st.storekey
    WHERE st.countryname <> 'Online'
)
SELECT storekey, countryname, state, squaremeters, CAST(revenue AS DOUBLE) AS revenue,
    CAST(profit AS DOUBLE) AS profit, CAST(units AS BIGINT) AS total_items_sold,
    CASE WHEN revenue IS NULL OR profit IS NULL THEN NULL
         WHEN revenue = 0 THEN 0.0
         ELSE CAST(round(CAST(profit AS DECIMAL(38,10)) / CAST(revenue AS DECIMAL(38,10)), 4) AS DOUBLE)
    END AS profit_margin
FROM r ORDER BY squaremeters DESC NULLS FIRST, storekey LIMIT 50
