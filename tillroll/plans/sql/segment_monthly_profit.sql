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
),
seg AS (
    SELECT m.*, c.year, c.monthnumber, c.month, c.monthshort, c.yearmonthshort
    FROM m
    JOIN calendar_days c ON c.calendar_date = m.orderdate
    WHERE m.productkey IN (SELECT productkey FROM products
                           WHERE categoryname = 'Computers' AND subcategoryname = 'Desktops')
      AND m.customerkey IN (SELECT customerkey FROM shoppers WHERE countryfull = 'United States')
)
SELECT year, yearmonthshort AS month, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
    CAST(sum(cost) AS DOUBLE) AS total_cost, CAST(sum(profit) AS DOUBLE) AS total_profit,
    avg(ratio) AS avg_margin
FROM seg GROUP BY year, yearmonthshort
