WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
)
SELECT 'customerkey' AS column_name, count(customerkey) AS checked,
    count(*) FILTER (WHERE customerkey IS NOT NULL AND customerkey NOT IN (SELECT customerkey FROM shoppers WHERE customerkey IS NOT NULL)) AS orphans,
    count(*) FILTER (WHERE customerkey IS NULL) AS null_values
FROM cur
UNION ALL
SELECT 'productkey' AS column_name, count(productkey) AS checked,
    count(*) FILTER (WHERE productkey IS NOT NULL AND productkey NOT IN (SELECT productkey FROM products WHERE productkey IS NOT NULL)) AS orphans,
    count(*) FILTER (WHERE productkey IS NULL) AS null_values
FROM cur
UNION ALL
SELECT 'storekey' AS column_name, count(storekey) AS checked,
    count(*) FILTER (WHERE storekey IS NOT NULL AND storekey NOT IN (SELECT storekey FROM stores WHERE storekey IS NOT NULL)) AS orphans,
    count(*) FILTER (WHERE storekey IS NULL) AS null_values
FROM cur
UNION ALL
SELECT 'orderdate' AS column_name, count(orderdate) AS checked,
    count(*) FILTER (WHERE orderdate IS NOT NULL AND orderdate NOT IN (SELECT calendar_date FROM calendar_days WHERE calendar_date IS NOT NULL)) AS orphans,
    count(*) FILTER (WHERE orderdate IS NULL) AS null_values
FROM cur
UNION ALL
SELECT 'deliverydate' AS column_name, count(deliverydate) AS checked,
    count(*) FILTER (WHERE deliverydate IS NOT NULL AND deliverydate NOT IN (SELECT calendar_date FROM calendar_days WHERE calendar_date IS NOT NULL)) AS orphans,
    count(*) FILTER (WHERE deliverydate IS NULL) AS null_values
FROM cur
