SELECT 'order_lines' AS table_name, count(*) AS row_count,
    count(*) FILTER (WHERE orderkey IS NULL OR linenumber IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT DISTINCT orderkey, linenumber FROM order_lines WHERE orderkey IS NOT NULL AND linenumber IS NOT NULL)) AS distinct_keys,
    count(*) - count(*) FILTER (WHERE orderkey IS NULL OR linenumber IS NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT orderkey, linenumber FROM order_lines WHERE orderkey IS NOT NULL AND linenumber IS NOT NULL)) AS extra_rows
FROM order_lines
UNION ALL
SELECT 'shoppers' AS table_name, count(*) AS row_count,
    count(*) FILTER (WHERE customerkey IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT DISTINCT customerkey FROM shoppers WHERE customerkey IS NOT NULL)) AS distinct_keys,
    count(*) - count(*) FILTER (WHERE customerkey IS NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT customerkey FROM shoppers WHERE customerkey IS NOT NULL)) AS extra_rows
FROM shoppers
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count,
    count(*) FILTER (WHERE productkey IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT DISTINCT productkey FROM products WHERE productkey IS NOT NULL)) AS distinct_keys,
    count(*) - count(*) FILTER (WHERE productkey IS NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT productkey FROM products WHERE productkey IS NOT NULL)) AS extra_rows
FROM products
UNION ALL
SELECT 'stores' AS table_name, count(*) AS row_count,
    count(*) FILTER (WHERE storekey IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT DISTINCT storekey FROM stores WHERE storekey IS NOT NULL)) AS distinct_keys,
    count(*) - count(*) FILTER (WHERE storekey IS NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT storekey FROM stores WHERE storekey IS NOT NULL)) AS extra_rows
FROM stores
UNION ALL
SELECT 'calendar_days' AS table_name, count(*) AS row_count,
    count(*) FILTER (WHERE calendar_date IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT DISTINCT calendar_date FROM calendar_days WHERE calendar_date IS NOT NULL)) AS distinct_keys,
    count(*) - count(*) FILTER (WHERE calendar_date IS NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT calendar_date FROM calendar_days WHERE calendar_date IS NOT NULL)) AS extra_rows
FROM calendar_days
UNION ALL
SELECT 'fx_rates' AS table_name, count(*) AS row_count,
    count(*) FILTER (WHERE rate_date IS NULL OR fromcurrency IS NULL OR tocurrency IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT DISTINCT rate_date, fromcurrency, tocurrency FROM fx_rates WHERE rate_date IS NOT NULL AND fromcurrency IS NOT NULL AND tocurrency IS NOT NULL)) AS distinct_keys,
    count(*) - count(*) FILTER (WHERE rate_date IS NULL OR fromcurrency IS NULL OR tocurrency IS NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT rate_date, fromcurrency, tocurrency FROM fx_rates WHERE rate_date IS NOT NULL AND fromcurrency IS NOT NULL AND tocurrency IS NOT NULL)) AS extra_rows
FROM fx_rates
