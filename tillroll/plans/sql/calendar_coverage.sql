WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
d AS (
    SELECT 'order' AS role, orderdate AS missing_date FROM cur
    UNION ALL
    SELECT 'delivery', deliverydate FROM cur
)
SELECT role, missing_date, count(*) AS lines
FROM d
WHERE missing_date IS NOT NULL AND missing_date NOT IN (SELECT calendar_date FROM calendar_days)
GROUP BY role, missing_date
