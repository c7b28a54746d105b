WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
coh AS (SELECT customerkey, CASE
        WHEN year(startdt) BETWEEN 1980 AND 1985 THEN '1980 - 1985'
        WHEN year(startdt) BETWEEN 1986 AND 1990 THEN '1986 - 1990'
        WHEN year(startdt) BETWEEN 1991 AND 1995 THEN '1991 - 1995'
        WHEN year(startdt) BETWEEN 1996 AND 2000 THEN '1996 - 2000'
        WHEN year(startdt) BETWEEN 2001 AND 2005 THEN '2001 - 2005'
        WHEN year(startdt) BETWEEN 2006 AND 2010 THEN '2006 - 2010'
        WHEN year(startdt) BETWEEN 2011 AND 2015 THEN '2011 - 2015'
        WHEN year(startdt) BETWEEN 2016 AND 2020 THEN '2016 - 2020'
    END AS cohort_bucket FROM shoppers),
per AS (
    SELECT cur.storekey, coh.cohort_bucket, count(*) AS total_items,
        sum(CAST(cur.netprice AS DECIMAL(18,6))) AS price
    FROM cur LEFT JOIN coh ON coh.customerkey = cur.customerkey
    GROUP BY ALL
)
SELECT s.storekey, s.countryname, s.state, per.cohort_bucket, per.total_items,
    CAST(round(per.price, 2) AS DOUBLE) AS total_revenue,
    CASE WHEN sum(per.price) OVER (PARTITION BY per.storekey) <> 0
        THEN CAST(per.price AS DOUBLE) / CAST(sum(per.price) OVER (PARTITION BY per.storekey) AS DOUBLE)
    END AS revenue_share
FROM per JOIN stores s ON s.storekey = per.storekey
WHERE s.countryname <> 'Online'
