WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
held AS (SELECT DISTINCT orderkey, productkey FROM cur JOIN products USING (productkey)),
n AS (SELECT productkey, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
    SELECT a.productkey AS product_a, b.productkey AS product_b, count(*) AS orders_both
    FROM held a JOIN held b ON a.orderkey = b.orderkey AND a.productkey < b.productkey GROUP BY 1, 2
)
SELECT product_a, product_b, na.orders AS orders_a, nb.orders AS orders_b, orders_both,
    CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT orderkey) FROM held)
        / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM pairs JOIN n na ON na.productkey = product_a JOIN n nb ON nb.productkey = product_b
