WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
r AS (
    SELECT cur.*,
        CASE
            WHEN customerkey IS NULL OR storekey IS NULL OR quantity IS NULL OR netprice IS NULL
                 OR unitcost IS NULL OR exchangerate IS NULL THEN 'missing_value'
            WHEN quantity <= 0 THEN 'bad_quantity'
            WHEN deliverydate < orderdate THEN 'early_delivery'
            WHEN customerkey NOT IN (SELECT customerkey FROM shoppers) THEN 'unknown_customer'
            WHEN productkey NOT IN (SELECT productkey FROM products) THEN 'unknown_product'
            WHEN storekey NOT IN (SELECT storekey FROM stores) THEN 'unknown_store'
            WHEN orderdate NOT IN (SELECT calendar_date FROM calendar_days) THEN 'unknown_date'
        END AS reason
    FROM cur
)
SELECT orderkey, linenumber, orderdate, deliverydate, customerkey, storekey, productkey, quantity, unitprice, netprice, unitcost, currencycode, exchangerate, loaded_at FROM r WHERE reason IS NULL
