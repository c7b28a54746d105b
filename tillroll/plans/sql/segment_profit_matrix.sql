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
SELECT monthshort AS month,
    CAST(sum(CASE WHEN year = 2016 THEN profit END) AS DOUBLE) AS y2016,
    CAST(sum(CASE WHEN year = 2017 THEN profit END) AS DOUBLE) AS y2017,
    CAST(sum(CASE WHEN year = 2018 THEN profit END) AS DOUBLE) AS y2018,
    CAST(sum(CASE WHEN year = 2019 THEN profit END) AS DOUBLE) AS y2019,
    CAST(sum(CASE WHEN year = 2020 THEN profit END) AS DOUBLE) AS y2020,
    CAST(sum(CASE WHEN year = 2021 THEN profit END) AS DOUBLE) AS y2021,
    CAST(sum(CASE WHEN year = 2022 THEN profit END) AS DOUBLE) AS y2022,
    CAST(sum(CASE WHEN year = 2023 THEN profit END) AS DOUBLE) AS y2023
FROM seg GROUP BY monthnumber, monthshort
