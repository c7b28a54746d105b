WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) = 1
),
sold AS (
    SELECT p.categoryname, productkey, d.year, sum(quantity) AS q,
        CAST(sum(CAST(netprice AS DECIMAL(18,6)) * quantity) AS DOUBLE) AS r,
        CAST(sum(CAST(unitcost AS DECIMAL(18,6)) * quantity) AS DOUBLE) AS c
    FROM cur JOIN products p USING (productkey) JOIN calendar_days d ON d.calendar_date = orderdate
    WHERE quantity > 0 AND netprice IS NOT NULL AND unitcost IS NOT NULL GROUP BY 1, 2, 3
),
pairs AS (
    SELECT coalesce(b.categoryname, a.categoryname) AS categoryname, coalesce(b.year, a.year + 1) AS year,
        a.q AS q0, a.r AS r0, a.c AS c0, b.q AS q1, b.r AS r1, b.c AS c1
    FROM sold a FULL JOIN sold b ON a.productkey = b.productkey AND b.year = a.year + 1
)
SELECT categoryname, CAST(year AS INT) AS year, round(sum(r0 - c0), 2) AS prior_profit,
    round(coalesce(sum((q1 - q0) * (r0 - c0) / q0), 0), 2) AS volume_effect,
    round(coalesce(sum(r1 - q1 * r0 / q0), 0), 2) AS price_effect,
    round(coalesce(sum(q1 * c0 / q0 - c1), 0), 2) AS cost_effect,
    round(coalesce(sum(r1 - c1) FILTER (q0 IS NULL), 0), 2) AS gained_products,
    round(coalesce(sum(c0 - r0) FILTER (q1 IS NULL), 0), 2) AS dropped_products, round(sum(r1 - c1), 2) AS profit
FROM pairs GROUP BY 1, 2 HAVING count(q0) > 0 AND count(q1) > 0
