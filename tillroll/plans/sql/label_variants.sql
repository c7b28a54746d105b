WITH v AS (
SELECT 'products.categoryname' AS column_name, lower(trim(nfc_normalize(categoryname))) AS canonical, categoryname AS variant, count(*) AS rows FROM products WHERE categoryname IS NOT NULL GROUP BY categoryname
UNION ALL
SELECT 'products.subcategoryname' AS column_name, lower(trim(nfc_normalize(subcategoryname))) AS canonical, subcategoryname AS variant, count(*) AS rows FROM products WHERE subcategoryname IS NOT NULL GROUP BY subcategoryname
UNION ALL
SELECT 'shoppers.countryfull' AS column_name, lower(trim(nfc_normalize(countryfull))) AS canonical, countryfull AS variant, count(*) AS rows FROM shoppers WHERE countryfull IS NOT NULL GROUP BY countryfull
UNION ALL
SELECT 'shoppers.statefull' AS column_name, lower(trim(nfc_normalize(statefull))) AS canonical, statefull AS variant, count(*) AS rows FROM shoppers WHERE statefull IS NOT NULL GROUP BY statefull
UNION ALL
SELECT 'stores.countryname' AS column_name, lower(trim(nfc_normalize(countryname))) AS canonical, countryname AS variant, count(*) AS rows FROM stores WHERE countryname IS NOT NULL GROUP BY countryname
UNION ALL
SELECT 'stores.state' AS column_name, lower(trim(nfc_normalize(state))) AS canonical, state AS variant, count(*) AS rows FROM stores WHERE state IS NOT NULL GROUP BY state
UNION ALL
SELECT 'order_lines.currencycode' AS column_name, lower(trim(nfc_normalize(currencycode))) AS canonical, currencycode AS variant, count(*) AS rows FROM order_lines WHERE currencycode IS NOT NULL GROUP BY currencycode
)
SELECT column_name, canonical, variant, rows
FROM v
QUALIFY count(*) OVER (PARTITION BY column_name, canonical) > 1
