WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT p.categoryname, p.subcategoryname, s.countryfull, s.statefull, d.year, d.monthnumber,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS revenue,
        round(CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS cost,
        round(CAST(netprice AS DECIMAL(18,6)) * quantity - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS profit,
        CAST(netprice AS DECIMAL(18,6)) AS price,
        CAST(quantity AS DECIMAL(38,0)) * CAST(netprice AS DECIMAL(38,6)) * CAST(exchangerate AS DECIMAL(38,6)) AS converted
    FROM cur JOIN products p USING (productkey) JOIN shoppers s USING (customerkey)
    JOIN calendar_days d ON d.calendar_date = cur.orderdate
)
SELECT CAST(2 - grouping(categoryname) - grouping(subcategoryname) AS INT) AS product_level,
    CAST(2 - grouping(countryfull) - grouping(statefull) AS INT) AS buyer_level,
    CAST(2 - grouping(year) - grouping(monthnumber) AS INT) AS time_level,
    categoryname, subcategoryname, countryfull, statefull, year, monthnumber, count(*) AS lines,
    CAST(sum(revenue) AS DOUBLE) AS total_revenue, CAST(sum(cost) AS DOUBLE) AS total_cost,
    CAST(sum(profit) AS DOUBLE) AS total_profit,
    avg(CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END) AS avg_margin,
    CAST(round(sum(price), 2) AS DOUBLE) AS unit_revenue, CAST(sum(converted) AS DOUBLE) AS converted_revenue
FROM m
GROUP BY ROLLUP (categoryname, subcategoryname), ROLLUP (countryfull, statefull), ROLLUP (year, monthnumber)
HAVING count(*) > 0
