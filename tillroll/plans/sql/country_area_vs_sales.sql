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
    SELECT countryname, countrycode, sum(squaremeters) AS total_squaremeters_by_country
    FROM stores GROUP BY countryname, countrycode
),
sales AS (
    SELECT st.countryname, st.countrycode, round(sum(ss.price), 2) AS total_revenue,
        round(sum(ss.margin), 2) AS total_profit
    FROM ss JOIN stores st ON st.storekey = ss.storekey
    GROUP BY st.countryname, st.countrycode
)
SELECT a.countryname, a.countrycode, a.total_squaremeters_by_country,
    CAST(s.total_revenue AS DOUBLE) AS total_revenue, CAST(s.total_profit AS DOUBLE) AS total_profit
FROM area a JOIN sales s ON s.countryname = a.countryname
WHERE a.countryname <> 'Online'
