WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
)
SELECT orderkey, linenumber, orderdate, deliverydate, customerkey, storekey, productkey, quantity, unitprice, netprice, unitcost, currencycode, exchangerate, loaded_at FROM cur
