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
area AS (
    SELECT countryname, sum(squaremeters) AS x FROM stores GROUP BY countryname, countrycode
),
sales AS (
    SELECT st.countryname, CAST(round(sum(ss.price), 2) AS DOUBLE) AS y
    FROM ss JOIN stores st ON st.storekey = ss.storekey
    GROUP BY st.countryname, st.countrycode
),
pairs AS (
    SELECT a.x, s.y FROM area a JOIN sales s ON s.countryname = a.countryname
    WHERE a.countryname <> 'Online' AND a.x IS NOT NULL AND s.y IS NOT NULL
)
SELECT count(*) AS pairs,
    CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs
