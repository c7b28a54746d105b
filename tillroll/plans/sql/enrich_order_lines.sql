WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT *,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS revenue,
        round(CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS cost,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity
              - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS profit,
        CASE WHEN round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) <> 0 THEN
            CAST(round(CAST(netprice AS DECIMAL(18,6)) * quantity
                       - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS DOUBLE)
            / CAST(round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS DOUBLE)
        END AS ratio
    FROM cur
)
SELECT m.orderkey, m.linenumber, m.orderdate, c.year, c.monthnumber, m.customerkey, s.countryfull, s.statefull,
    CASE
        WHEN year(s.startdt) BETWEEN 1980 AND 1985 THEN '1980 - 1985'
        WHEN year(s.startdt) BETWEEN 1986 AND 1990 THEN '1986 - 1990'
        WHEN year(s.startdt) BETWEEN 1991 AND 1995 THEN '1991 - 1995'
        WHEN year(s.startdt) BETWEEN 1996 AND 2000 THEN '1996 - 2000'
        WHEN year(s.startdt) BETWEEN 2001 AND 2005 THEN '2001 - 2005'
        WHEN year(s.startdt) BETWEEN 2006 AND 2010 THEN '2006 - 2010'
        WHEN year(s.startdt) BETWEEN 2011 AND 2015 THEN '2011 - 2015'
        WHEN year(s.startdt) BETWEEN 2016 AND 2020 THEN '2016 - 2020'
    END AS cohort_bucket,
    m.storekey, st.countryname AS store_country, m.productkey, p.categoryname, p.subcategoryname, m.quantity,
    CAST(m.revenue AS DOUBLE) AS revenue, CAST(m.cost AS DOUBLE) AS cost, CAST(m.profit AS DOUBLE) AS profit,
    CAST((CAST(m.quantity AS DECIMAL(38,0)) * CAST(m.netprice AS DECIMAL(38,6)) * CAST(m.exchangerate AS DECIMAL(38,6))) AS DOUBLE) AS net_revenue
FROM m JOIN products p ON p.productkey = m.productkey
       JOIN shoppers s ON s.customerkey = m.customerkey
       JOIN stores st ON st.storekey = m.storekey
       JOIN calendar_days c ON c.calendar_date = m.orderdate
