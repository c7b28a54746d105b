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
pairs AS (
    SELECT st.squaremeters AS x, CAST(round(ss.price, 2) AS DOUBLE) AS y
    FROM stores st JOIN ss ON ss.storekey = st.storekey
    WHERE st.countryname <> 'Online' AND st.squaremeters IS NOT NULL AND ss.price IS NOT NULL
)
SELECT count(*) AS pairs,
    CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs
