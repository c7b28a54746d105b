WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
u AS (
    SELECT *, CAST(netprice AS DECIMAL(18,6)) AS price,
           CAST(netprice AS DECIMAL(18,6)) - CAST(unitcost AS DECIMAL(18,6)) AS margin
    FROM cur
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
    END AS cohort_bucket FROM shoppers WHERE statefull = 'California')
SELECT coh.cohort_bucket, CAST(round(sum(price), 2) AS DOUBLE) AS total_revenue,
    CAST(sum(quantity) AS BIGINT) AS total_items, CAST(round(sum(margin), 2) AS DOUBLE) AS total_profit
FROM u JOIN coh ON coh.customerkey = u.customerkey
GROUP BY coh.cohort_bucket
